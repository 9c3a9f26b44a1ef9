"""Table schemas, readers and ingest jobs."""
