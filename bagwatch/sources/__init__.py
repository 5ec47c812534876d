"""Readers and writers: store listings, object contents, notifications,
bucket settings, and the fixity ledger."""
