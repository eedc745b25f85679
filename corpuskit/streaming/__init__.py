"""Structured Streaming jobs that keep stored tables current from a growing run log."""
