"""Structured Streaming jobs over the shop's event tables."""
