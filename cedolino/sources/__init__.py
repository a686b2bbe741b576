"""Readers and writers: declared schemas, table loading, CSV reports, upserts."""
