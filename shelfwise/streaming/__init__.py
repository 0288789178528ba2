"""Structured Streaming jobs over delivered files and landed stock records."""
