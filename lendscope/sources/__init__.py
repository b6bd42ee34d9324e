"""Readers for exports and tables, and writers for results."""
