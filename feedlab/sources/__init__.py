"""Readers: line tables, CSV parsed from lines, text/CSV/JSON files, JDBC tables."""
