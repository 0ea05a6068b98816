"""Readers: project tables, collections, raw JSON lines, dumped search pages and bulk logs."""
