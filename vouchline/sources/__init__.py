"""I/O layer: explicit schemas, source readers, persisted tables and scratch storage."""
