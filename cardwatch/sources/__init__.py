"""Readers and writers: history tables, landed feed files, point tables."""
