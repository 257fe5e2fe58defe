"""Structured Streaming jobs that process the change feeds and incoming export lines."""
