"""Readers for landed tables and writers for job results."""

from mercatus.sources.tables import read_latest_version, read_table, write_version

__all__ = ["read_latest_version", "read_table", "write_version"]
