"""Readers for raw tables, landed files and the catalog, and sinks for results."""
