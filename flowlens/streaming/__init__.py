"""Structured Streaming jobs. Each can be stopped and restarted at any point."""
