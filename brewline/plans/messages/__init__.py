"""Malformed message handling and log health checks."""
