"""Structured Streaming jobs over capture files as they arrive."""
