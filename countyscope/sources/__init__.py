"""Stored tables, delimited files and raw CSV lines."""
