"""Structured Streaming jobs over an arriving prediction log."""
