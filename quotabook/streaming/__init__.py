"""Structured Streaming jobs over webhook deliveries and the request log."""
