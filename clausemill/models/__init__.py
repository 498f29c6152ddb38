"""Interfaces for user-supplied models, and the library's lightweight built-in models."""
