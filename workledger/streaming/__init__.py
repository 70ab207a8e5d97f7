"""Structured Streaming: the insert rules and the change-request log applied per micro-batch."""
