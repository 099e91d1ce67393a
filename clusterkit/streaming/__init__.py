"""Incremental jobs built on Structured Streaming."""
