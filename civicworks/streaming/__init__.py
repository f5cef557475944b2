"""Structured Streaming jobs over landed attempt logs and detail documents."""
