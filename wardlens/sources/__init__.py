"""Data I/O: declared schemas, raw files, scratch storage and published outputs."""
