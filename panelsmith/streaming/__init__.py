"""Streaming jobs that update tables incrementally as files arrive.

Each job takes streaming DataFrames and an output directory, processes all data available since its
checkpoint, and returns the table. No job uses a watermark, because late rows must never be dropped.
Instead, every table's merge is idempotent and order-independent, which also makes it safe to replay
a batch after a failure.
"""
