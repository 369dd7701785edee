"""Readers: the raw event tables, log and CSV files, and message topics."""
