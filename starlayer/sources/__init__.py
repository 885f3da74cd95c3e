"""Readers for the landed tables and the statistics service."""

from starlayer.sources.tables import read_layer, read_table

__all__ = ["read_layer", "read_table"]
