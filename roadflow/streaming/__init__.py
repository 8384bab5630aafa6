"""Structured Streaming jobs: continuous ingest and the streams derived from the feed."""
