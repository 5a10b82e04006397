"""Structured Streaming jobs and their shared components."""
