"""Structured Streaming versions of the replay and its parts."""
