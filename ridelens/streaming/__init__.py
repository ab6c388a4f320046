"""Structured Streaming jobs that keep the ping store and derived tables up to date."""
