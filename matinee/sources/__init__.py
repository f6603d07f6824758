"""Readers and writers for tables, delimited text, topics and scratch storage."""
