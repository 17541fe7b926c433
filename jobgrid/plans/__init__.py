"""Jobs over the tables of one folder: market findings, health checks, curation, ingest."""
