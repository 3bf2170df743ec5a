"""Readers and writers: raw tables, TSV dumps, saved cleaned tables."""
