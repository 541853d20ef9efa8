"""Structured Streaming jobs that incrementally update the stored ledgers.

Tax records can arrive months late and must still be included, so no job uses a watermark. State is
retained indefinitely in RocksDB and partitioned by keys that prevent skew from any single account.
"""
