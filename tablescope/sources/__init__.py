"""Readers for uploaded files, the landing manifest and JSON sinks."""
