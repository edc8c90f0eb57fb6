"""Structured Streaming jobs: topic report and quarantine, landed-file stream, ingest counts."""
