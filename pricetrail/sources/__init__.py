"""Readers and writers for input tables, configuration files, pages, snapshots and date-partitioned tables."""
