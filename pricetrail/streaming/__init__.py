"""Structured Streaming jobs that incrementally update tables as pages, listings and price statistics arrive."""
