"""Readers and writers: raw tables, the daily lake, zipped archives and journal files."""
