"""Structured Streaming jobs: the VWAP stream and the history loader."""
