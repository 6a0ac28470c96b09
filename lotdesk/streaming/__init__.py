"""Incremental jobs on Structured Streaming: landed-file checks, feed ingestion, page extraction.

Each job reads its landed table as a file stream and processes micro-batches
with ``foreachBatch`` into per-batch folders (``batch_id=<n>``). A replayed
batch whose folder already committed is skipped, so a batch lands exactly
once; progress is kept in a checkpoint below the job's state folder, and
rerunning after a stop resumes without loss or repeats.
"""
