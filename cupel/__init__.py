"""Cupel: a layered sales warehouse on PySpark.

CRM and ERP extracts are ingested raw (bronze), cleaned (silver) and published as a star schema
(gold), with quality checks at every layer. ``cupel.plans.full_load`` runs the pipeline end to end.
"""

__version__ = "0.1.0"
