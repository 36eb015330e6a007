"""Restart-safe Structured Streaming jobs that process incoming staging files."""
