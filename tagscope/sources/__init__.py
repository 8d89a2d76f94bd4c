"""Readers and writers for tables, files, logs and saved models."""
