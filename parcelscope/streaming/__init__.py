"""Structured Streaming jobs: incremental cleaning, running state counts and request scoring.

Every job reads its source as a file stream, keeps its progress in a
checkpoint folder, and writes each micro-batch with ``foreachBatch`` into its
own ``batch_id=<n>`` folder in append mode, so nothing is ever deleted.  A
batch replayed after a restart lands again under the same id; readers take the
newest copy per key, which makes the results exactly-once by key.
"""
