"""Incremental table updates as new files arrive.

Readings can arrive decades late, so no watermark could safely evict state. State is therefore
kept in the stored tables themselves: Structured Streaming tracks which files were read, and each
micro-batch is merged into a store idempotently.
"""
