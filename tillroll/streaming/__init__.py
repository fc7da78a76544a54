"""Structured Streaming jobs that incrementally update warehouse tables.

Results do not depend on batch boundaries, arrival order or restarts. Rows and duplicates can arrive arbitrarily
late, so no watermark is used to evict state: the state store holds one small entry per order or update.
"""
