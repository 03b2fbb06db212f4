"""Data quality: checks that return failing rows, profiles for manual review, and persisted reports."""
