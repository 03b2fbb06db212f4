"""Machine learning models trained on warehouse tables and persisted in the warehouse."""
