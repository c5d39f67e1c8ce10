"""Readers of the billing tables and writers of bill outputs."""

from meterbill.sources.tables import BillingTables, load_tables, read_table, read_usage

__all__ = ["BillingTables", "load_tables", "read_table", "read_usage"]
