"""End-to-end jobs: gold tables, refresh, serving views, ingest, merges."""
