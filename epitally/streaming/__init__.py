"""Structured Streaming jobs that update tables as data arrives in an inbox folder."""
