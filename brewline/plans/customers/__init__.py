"""Customer account and payment card analytics."""
