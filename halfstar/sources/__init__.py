"""Readers and writers for tables, text files, zip archives and intermediate results."""
