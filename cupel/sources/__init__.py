"""Reading and writing files: typed snapshots, CSV extracts and CSV exports."""
