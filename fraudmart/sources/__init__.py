"""Readers and writers for staging tables, delivered files, the source database and persisted tables."""
