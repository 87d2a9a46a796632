"""Readers and writers for tables, JSON Lines, CSV, topics and the raw archive."""
