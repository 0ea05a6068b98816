"""DataFrame operators: keyed writes, scripts, routing, shaping, grouping, bulk logs and ingest."""
