"""Incrementally maintained tables.

Every store provides ``load()`` and ``read()``. Loads are idempotent and safe to interrupt,
so a store can also serve as a sink for streaming micro-batches.
"""
