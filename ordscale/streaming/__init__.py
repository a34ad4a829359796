"""Structured Streaming and incremental versions of the corpus and scoring jobs."""
