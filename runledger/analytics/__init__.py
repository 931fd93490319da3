"""Run history reports. Each takes feeds and deduplicates runs to their latest record."""
