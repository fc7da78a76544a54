"""Warehouse models: staging, enriched orders, payment history and the six marts."""
