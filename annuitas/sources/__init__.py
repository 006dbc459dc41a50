"""Readers and writers: input tables, catalog tables with atomic replacement, CSV files."""
