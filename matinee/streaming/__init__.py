"""Structured Streaming jobs that incrementally update tables from the rating topic."""
