"""Structured Streaming jobs over raw trip files as they arrive."""
