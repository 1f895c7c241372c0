"""Structured Streaming jobs for incremental ingestion and for keeping tables up to date during a crawl.

Crawl data can arrive months late and must still be processed, so no job sets a watermark. State is stored in
RocksDB on executor disks and checkpointed, and every sink handles replayed batches idempotently.
"""
