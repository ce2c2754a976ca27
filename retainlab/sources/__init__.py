"""Readers and writers for founder tables, model label files and label outputs."""
