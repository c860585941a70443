"""Continuous jobs: detection, ingest, pass-through, logging and delivery on Structured Streaming."""
