"""Readers and writers for input tables, message topics, keyed tables and scratch storage."""
