"""Readers: tables, text files, delimited files, topics, JDBC, sequence files."""
