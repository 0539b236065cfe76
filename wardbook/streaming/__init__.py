"""Structured Streaming jobs that incrementally update stored tables on each micro-batch."""
