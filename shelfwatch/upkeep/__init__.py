"""Incrementally maintained tables, each derived from a single log."""
