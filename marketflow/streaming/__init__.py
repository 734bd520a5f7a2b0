"""Checkpointed Structured Streaming jobs for data collection, indexing, live views and monitoring."""
