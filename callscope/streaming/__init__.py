"""Structured Streaming jobs: ingest, traffic counts, corrections and scoring as records land."""
