"""Structured Streaming jobs. Each resumes from its progress directory without losing or duplicating rows."""
