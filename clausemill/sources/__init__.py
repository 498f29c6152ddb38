"""Readers and writers for input tables, delivered JSON files and stored results."""
