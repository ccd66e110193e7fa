"""Helpers for accepting either a Column or a column name, as `pyspark.sql.functions` does."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Return `value` as a Column, treating a string as a column name."""
    return F.col(value) if isinstance(value, str) else value
