"""Readers and writers for feed responses, price dumps, CSV tables, snapshots and stored tables."""
