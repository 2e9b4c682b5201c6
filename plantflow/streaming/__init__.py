"""Structured Streaming jobs: streaming roll-up, scoring and monitoring."""
