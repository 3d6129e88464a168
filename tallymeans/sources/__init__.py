"""Readers and writers for tables, text files, raw records, reports and persisted state."""
