"""End-to-end streaming jobs, including shutdown, failure and recovery scenarios."""
