"""Structured Streaming jobs over landed rent-roll files."""
