"""Table readers, declared schemas, CSV ingest and sinks."""
