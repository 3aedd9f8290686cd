"""Structured Streaming jobs whose final output is independent of micro-batch boundaries."""
