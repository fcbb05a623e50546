"""Structured Streaming jobs: continuous ingestion, search, answering and index merging.

Each job is a ``foreachBatch`` sink that writes one folder per micro-batch in overwrite mode,
so a batch replayed after a restart replaces its own earlier output: together with the
stream checkpoint this makes every write exactly once.
"""
