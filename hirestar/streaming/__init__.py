"""Structured Streaming jobs over the postings feed."""
