"""Structured Streaming versions of the incremental jobs.

Each job reads new Parquet files from a landing folder, keeps its progress in
a checkpoint folder, and writes results so that a stop and restart at any
point neither loses nor repeats work: file sinks are exactly-once by their
commit log, and ``foreachBatch`` sinks write one version per batch id, so a
replayed batch overwrites its own output.
"""
