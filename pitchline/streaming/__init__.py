"""Structured Streaming jobs over the match and rumour feeds."""
