"""Readers and writers: typed tables, text files, snapshots and keyed tables."""
