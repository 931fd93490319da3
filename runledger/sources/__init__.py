"""Data sources: landed files, the live service and SQL."""
