"""Structured Streaming jobs over the order, line and program-document feeds."""
