"""Incremental loads that apply changes to existing tables instead of reloading them in full.

Steps are idempotent: each takes a batch name and is skipped if that batch is already committed to its table,
so an interrupted job can be resumed by rerunning it.
"""
