"""Readers and writers for tables, CSV sheets, JSON documents and persisted tables."""
