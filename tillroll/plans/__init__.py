"""Resumable multi-step pipelines: full refresh, export and end-to-end."""
