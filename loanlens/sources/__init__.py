"""Readers for the input tables and writers for report tables."""

from loanlens.sources.tables import KEYS, SCHEMAS, LoanTables, read_table

__all__ = ["KEYS", "SCHEMAS", "LoanTables", "read_table"]
