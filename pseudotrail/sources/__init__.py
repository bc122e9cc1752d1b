"""Readers and writers with declared schemas."""

from pseudotrail.sources.tables import SCHEMAS, Cohort, read_table

__all__ = ["SCHEMAS", "Cohort", "read_table"]
