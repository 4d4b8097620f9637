"""Structured Streaming jobs over clickstream files landing in a folder."""
