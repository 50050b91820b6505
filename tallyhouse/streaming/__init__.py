"""Streaming jobs that update warehouse tables from late and out-of-order data.

A ledger must accept arbitrarily late records, so no watermark could evict entries from Spark's
state store. State is kept in warehouse tables instead, and each micro-batch appends to them.
"""
