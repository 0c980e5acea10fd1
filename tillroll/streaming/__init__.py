"""Structured Streaming jobs that update tables as source files arrive.

The jobs accept arbitrarily late data, so they use no watermark. State for joins, deduplication and
aggregations lives in Spark's RocksDB state store, where a micro-batch accesses only its own keys.
Each micro-batch commits its changes under its batch ID, which makes replays idempotent.
"""
