"""Structured Streaming jobs over the message log and text files."""
