"""Structured Streaming jobs for incoming responses and documents.

Documents can arrive days late and must never be dropped. No watermark could therefore safely evict anything
from Spark's state store, and executor state would grow without bound. These jobs keep their state in tables
instead, partitioned by date if they grow over time. Each micro-batch reads and writes only the date
partitions it has rows for, regardless of how long the stream has been running.
"""
