"""Readers and writers for tables, delivered CSV files, definition files and the file store."""
