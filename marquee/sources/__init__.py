"""Readers, parsers, landing and publishing of tables and files."""
