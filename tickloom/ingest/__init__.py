"""Ingest raw venue data into clean, complete tables: normalisation, validation, repair and auditing."""
