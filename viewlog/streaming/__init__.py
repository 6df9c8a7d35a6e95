"""Incremental (Structured Streaming) versions of the daily reports."""
