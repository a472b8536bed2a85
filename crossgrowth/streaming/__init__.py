"""Structured Streaming jobs that keep report aggregates up to date."""
