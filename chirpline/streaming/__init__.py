"""Structured Streaming jobs: new-entry marks, text dedup, scoring, archiving."""
