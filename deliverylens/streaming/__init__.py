"""Structured Streaming jobs with exactly-once epoch output and checkpointed state."""
