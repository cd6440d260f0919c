"""Structured Streaming jobs over the topic and the landing folder."""
