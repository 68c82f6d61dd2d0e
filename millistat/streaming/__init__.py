"""Structured Streaming jobs: continuous ingest and continuously updated statistics.

Each job reads a folder (or file) of parquet as a file stream, keeps its
progress and state in a checkpoint under the shared work folder, and writes
through a sink that is exactly-once across restarts: the file sink's
commit log for appends, or versioned snapshots from ``foreachBatch`` for
results that are recomputed as a whole.
"""
