"""Data sources: catalog tables and their partitions, folders and inline samples."""
