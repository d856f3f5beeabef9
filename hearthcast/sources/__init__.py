"""Readers and writers for landed tables, payloads and the history store."""
