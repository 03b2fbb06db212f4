"""Approximate aggregations using bounded-size sketches, for queries where an exact result would shuffle every key."""
