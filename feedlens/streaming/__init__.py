"""Structured Streaming jobs over the action and assignment logs."""
