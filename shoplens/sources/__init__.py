"""Reading the star schema and writing result tables."""

from shoplens.sources.star import SchemaMismatch, Star, conform, load_star, read_table, write_table

__all__ = ["SchemaMismatch", "Star", "conform", "load_star", "read_table", "write_table"]
