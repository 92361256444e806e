"""Readers and writers: seeds, table snapshots, staging areas, the archive store and the ledger."""
