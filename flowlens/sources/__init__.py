"""Readers and writers for tables, capture files, models and runs."""
