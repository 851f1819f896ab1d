"""Structured Streaming forms of the grain totals and record-quality counts."""
