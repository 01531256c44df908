"""Structured Streaming jobs that keep the keyed tables current."""
