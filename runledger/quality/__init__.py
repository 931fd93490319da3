"""Data quality checks for landed data, and freshness and completeness checks for incremental loads."""
