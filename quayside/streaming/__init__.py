"""Structured Streaming jobs. Each starts and returns a query; ``await_termination`` blocks until it finishes."""
