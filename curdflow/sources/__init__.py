"""Readers and writers: landed typed tables, landed CSV lines, CSV files."""
