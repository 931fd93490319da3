"""Warehouse table definitions, storage and load reports."""
