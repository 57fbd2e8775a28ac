"""Structured Streaming jobs: Bronze ingest, Silver cleaning and Gold analytics."""
