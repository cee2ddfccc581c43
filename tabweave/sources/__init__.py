"""Readers and writers for tables, CSV files, small documents and append-only tables with atomic commits.

Nothing in this package deletes or overwrites a file.
"""
