"""Readers and writers for tables, document folders, parameters, reports and persisted state."""
