"""Structured Streaming versions of the summaries, kept current as data arrives."""
