"""Data I/O: explicit schemas, input tables, persisted tables and scratch storage."""
