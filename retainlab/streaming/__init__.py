"""Structured Streaming jobs over appended founder and label files."""
