"""Exploratory queries for profiling new data before relying on or changing a cleansing rule.

``rules`` shows the effect of each cleansing rule in isolation, ``rows`` profiles individual tables, ``links``
inspects the joins between them, and ``values`` profiles individual columns.
"""
