"""Readers and writers for files and stored tables."""
