"""Late data and watermark analysis."""
