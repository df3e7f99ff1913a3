"""Structured Streaming jobs over the order record log."""
