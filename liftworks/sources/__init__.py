"""Schemas, readers and the tables that jobs write."""
