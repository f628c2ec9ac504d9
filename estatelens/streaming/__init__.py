"""Structured Streaming jobs: incremental ingest and running KPIs.

Each job reads a landing folder as a file stream, keeps its progress in a
checkpoint folder and writes through ``foreachBatch`` so that every write of
a micro-batch is idempotent: a batch replayed after a failure or restart
replaces what its first attempt wrote instead of adding to it.
"""
