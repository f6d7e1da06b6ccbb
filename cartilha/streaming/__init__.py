"""Structured Streaming jobs over the message log of new measurements."""
