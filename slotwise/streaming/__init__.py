"""Structured Streaming versions of the slot statistics and line quarantine."""
