"""Sinks: file, catalog, lakehouse and database writers."""
