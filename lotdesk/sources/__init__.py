"""Readers and writers: landed row tables, file listings, CSV exports and snapshots."""
