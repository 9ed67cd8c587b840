"""Readers with fixed schemas, text/JDBC sources, and writers."""
