"""Structured Streaming versions of the recharge ingest and running totals.

Sources are folders where feed files land over time (read with a fixed
schema, up to a number of bytes per micro-batch). Every query keeps its
progress in a checkpoint folder, so a stopped query restarts where it left
off; sinks write one partition per micro-batch id with dynamic partition
overwrite, so a replayed micro-batch replaces its own output instead of
adding to it.
"""
