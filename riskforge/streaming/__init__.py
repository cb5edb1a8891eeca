"""Incremental loads of newly arrived files with Structured Streaming."""
