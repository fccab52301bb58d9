"""Readers of the project's tables and raw files."""
