"""Small helpers for accepting column names or Column objects."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(col) -> Column:
    """A Column for a name or a Column."""
    return F.col(col) if isinstance(col, str) else col
