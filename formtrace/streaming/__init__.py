"""Structured Streaming jobs that incrementally update tables as files arrive.

Readings can arrive days late and must not be dropped, so no watermark could safely evict state from
Spark's built-in state stores. The jobs keep their state in Parquet tables instead, and each
micro-batch reads and rewrites only the affected partitions.
"""
