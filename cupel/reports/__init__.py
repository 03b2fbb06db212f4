"""Business reports on the gold and silver tables."""
