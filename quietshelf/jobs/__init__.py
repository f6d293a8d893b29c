"""Jobs that write to storage: the six pipeline stages, file ingestion and incremental refreshes."""
