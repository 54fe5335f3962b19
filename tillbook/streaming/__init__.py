"""Structured Streaming jobs that incrementally update warehouse tables.

Input can arrive arbitrarily late and must still be counted exactly once. That rules out watermarks,
and without them Spark's state store would grow without bound. The streams are therefore stateless
and persist their data in partitioned tables, where each micro-batch touches only the partitions it
needs. Every step is idempotent, so Spark's at-least-once delivery gives exactly-once results.
"""
