"""Readers and writers for input tables, landing zone files, snapshots and the layered warehouse."""
