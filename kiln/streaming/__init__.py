"""Continuous jobs on Structured Streaming and their replay-safe state."""
