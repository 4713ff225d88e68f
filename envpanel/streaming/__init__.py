"""Structured Streaming jobs that keep monthly tables current as deliveries arrive."""
