"""Structured Streaming ingestion from landing folders.

No stream uses a watermark, because source data can arrive weeks late and must still be processed. Each stream
checkpoints to the warehouse and records micro-batch IDs in its table commits, giving exactly-once writes across
restarts.
"""
