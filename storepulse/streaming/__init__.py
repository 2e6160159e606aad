"""Incremental jobs on Structured Streaming: ingest, stateful scoring, monthly points."""
