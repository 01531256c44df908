"""Readers of the landed tables, station files and feed payloads, and table writers."""
