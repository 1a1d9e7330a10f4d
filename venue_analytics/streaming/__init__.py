"""Structured Streaming versions of the loads and counters.

Sources are folders where feed slices arrive as parquet files.  Every query
keeps its progress in a checkpoint below the session's shared checkpoint
folder, so a restarted query resumes where it stopped.  Sinks are written by
``foreachBatch`` in ways that make a replayed micro-batch harmless.
"""
