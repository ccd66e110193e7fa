"""Structured Streaming jobs. Each takes a streaming DataFrame and resumes from its own checkpoint."""
