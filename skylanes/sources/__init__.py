"""Readers for the tables and files the jobs consume."""

from skylanes.sources.tables import TABLES, read_table

__all__ = ["TABLES", "read_table"]
