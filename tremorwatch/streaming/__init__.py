"""Incremental jobs on Structured Streaming.

Each stream reads new input files, and ``foreachBatch`` merges every
micro-batch into a stored table so that the final table equals the batch job
over all input. Merges are idempotent: replaying a batch after a restart
rewrites the same snapshot or skips rows already stored.
"""
