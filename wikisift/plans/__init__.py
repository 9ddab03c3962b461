"""Whole jobs: ingest, snapshot merges, and the table-reading entry points."""
