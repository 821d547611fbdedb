"""Structured Streaming jobs over landing folders.

Each ``start_*`` function starts a query and returns it.  Progress lives in
the query's checkpoint folder, so stopping and restarting with the same
checkpoint resumes after the last committed micro-batch: file sinks are
exactly-once through their metadata log, and tables maintained with
``foreachBatch`` are committed with the micro-batch id, so a replayed batch
is skipped.
"""
