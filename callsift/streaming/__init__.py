"""Structured Streaming jobs. Each produces the same final result as its batch equivalent, regardless of micro-batch boundaries."""
