"""Streaming and backfill queries for windowed statistics of order totals."""
