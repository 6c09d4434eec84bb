"""Structured Streaming jobs that keep the monitor tables current as observations land."""
