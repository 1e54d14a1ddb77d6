"""Structured Streaming jobs that label, score and evaluate files as they land."""
