"""Data I/O: explicit schemas, streams, atomic writes and shared scratch storage."""
