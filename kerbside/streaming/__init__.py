"""Structured Streaming jobs over landed sensor lines and corpus lines."""
