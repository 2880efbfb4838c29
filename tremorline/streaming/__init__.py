"""Streaming jobs that update tables incrementally as feed files arrive.

Rows can arrive days late and out of order, and none may be dropped, so watermarks cannot be used. To avoid an
unbounded state store, each job keeps its state in partitioned tables and rewrites only the partitions affected
by a micro-batch. Batches are idempotent, which together with Spark's checkpointing gives exactly-once
semantics.
"""
