"""Structured Streaming jobs: landing raw rows into bronze continuously and
keeping current tables and event counts up to date as rows arrive."""
