"""Readers and writers of the service's tables, all with declared schemas."""
