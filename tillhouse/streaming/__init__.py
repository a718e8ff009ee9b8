"""Structured Streaming jobs that update the tables as exports arrive."""
