"""Structured Streaming jobs: incident ingest and live metric state."""
