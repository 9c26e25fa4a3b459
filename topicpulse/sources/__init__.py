"""Declared-schema readers for the landed tables, word lists and keyword queries."""
