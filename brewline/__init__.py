"""Streaming ingestion, statistics and table maintenance for coffee orders, on Apache Spark."""

__version__ = "0.2.0"
