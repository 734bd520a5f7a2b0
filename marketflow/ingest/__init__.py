"""Ingest raw frames and topic messages into typed, enriched tables."""
