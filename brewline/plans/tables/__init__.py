"""Writing, reading and maintaining the stored order tables."""
