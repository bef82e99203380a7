"""Readers and writers: revision dumps, rank states, score files and Parquet tables."""
