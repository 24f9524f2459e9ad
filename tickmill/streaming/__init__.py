"""Structured Streaming jobs: topic to table, several feeds at once, and stream monitors."""
