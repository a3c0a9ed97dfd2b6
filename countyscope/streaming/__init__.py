"""Structured Streaming jobs over delivered files arriving in a landing folder."""
