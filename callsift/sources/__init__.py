"""Readers and writers for input tables, CSV feeds, the landing directory and the warehouse."""
