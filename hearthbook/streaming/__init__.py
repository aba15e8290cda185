"""Structured Streaming jobs that incrementally update tables from spans, deliveries and transactions."""
