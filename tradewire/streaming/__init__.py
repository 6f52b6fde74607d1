"""Structured Streaming jobs: the table writer, the frame publisher, and live aggregates."""
