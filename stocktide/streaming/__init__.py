"""Structured Streaming jobs that incrementally update archives and tables."""
