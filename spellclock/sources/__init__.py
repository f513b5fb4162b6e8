"""Readers and writers for the archive, word lists, input tables and result tables."""
