"""Table-agnostic DataFrame operators. They take column names and contain no CRM- or ERP-specific logic."""
