"""Sinks for partitioned Parquet tables and outgoing messages, plus table maintenance."""
