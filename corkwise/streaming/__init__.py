"""Structured Streaming jobs that incrementally update tables as reviews arrive."""
