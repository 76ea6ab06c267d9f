"""Readers and writers: delimited lists and reports, JSON records and pages, XML
records, rotated text logs, file listings, database reads, and stored tables that
are appended idempotently (deduplicating ingest, daily partitions, snapshots)."""
