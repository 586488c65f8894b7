"""Structured Streaming variants of the page extract and the generation fact load.

Both read their source with ``readStream`` and merge every micro-batch into a Parquet
table with ``foreachBatch``.  The merge is a deterministic function of (stored state,
micro-batch), so replaying a micro-batch after a failure leaves the same table: with
the stream checkpoint this gives exactly-once results on restart.
"""
