"""Structured Streaming jobs that keep reports and the encounter table current."""
