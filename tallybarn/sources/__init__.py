"""Readers for landed tables, files and payloads, and writers for output tables."""
