"""Structured Streaming jobs: file-stream ingest and stateful aggregates with checkpoints."""
