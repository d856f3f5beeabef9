"""Structured Streaming jobs over landing folders of hub state rows."""
