"""Readers for the landed tables and feed files."""
