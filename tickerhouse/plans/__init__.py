"""Pipeline jobs for ingestion, incremental refresh, full rebuild and fetch state tracking."""
