"""Readers and writers: delimited files, landed raw files, topics, tables."""
