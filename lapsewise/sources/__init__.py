"""Readers and writers: declared-schema tables, CSV files and workbook cells."""
