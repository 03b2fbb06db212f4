"""Batch loads for the warehouse: setup, bronze, silver, gold, and the full load that runs them all."""
