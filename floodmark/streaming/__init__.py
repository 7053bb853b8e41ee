"""Structured Streaming jobs.

The `batch` column is a record's arrival minute and is unrelated to Spark's micro-batch ID
(`batch_id`). Every job produces the same tables regardless of micro-batch boundaries or restarts.
"""
