"""Producer-side queries that publish orders as messages."""
