"""Grouped totals, counts and top-k selections.

Aggregates run as a partial aggregate before the shuffle and a final one after it, so a
key holding a large share of the rows is reduced to one row per task before it moves.
Top-k selections keep ``orderBy`` and ``limit`` adjacent, which Spark plans as a
per-partition top-k followed by a small merge, never a full sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.columns import as_column

MONEY_TOTAL = "decimal(38,2)"


def group_total(df: DataFrame, by: str | Sequence[str], amount, name: str = "total_sales") -> DataFrame:
    """Sum of ``amount`` per group; NULL amounts are skipped, a NULL key is its own group."""
    keys = [by] if isinstance(by, str) else list(by)
    return df.groupBy(*keys).agg(F.sum(as_column(amount)).cast(MONEY_TOTAL).alias(name))


def group_count(df: DataFrame, by: str | Sequence[str], name: str = "count", counted=None) -> DataFrame:
    """Row count per group, or the count of non-NULL ``counted`` values."""
    keys = [by] if isinstance(by, str) else list(by)
    measure = F.count(F.lit(1)) if counted is None else F.count(as_column(counted))
    return df.groupBy(*keys).agg(measure.alias(name))


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Frequency of each value of ``col`` (NULL included) as ``count``."""
    return group_count(df, col, "count")


def distinct_values(df: DataFrame, cols: str | Sequence[str]) -> DataFrame:
    """Distinct combinations of ``cols``; NULL counts as a value."""
    keys = [cols] if isinstance(cols, str) else list(cols)
    return df.select(*keys).distinct()


def row_count(df: DataFrame, name: str = "row_count") -> DataFrame:
    """One row with the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(name))


def top_k(df: DataFrame, order: Sequence[Column], k: int, offset: int = 0) -> DataFrame:
    """Rows ``offset + 1`` to ``offset + k`` in a total ``order``."""
    ranked = df.orderBy(*order)
    if offset:
        return ranked.limit(offset + k).offset(offset)
    return ranked.limit(k)


def one_row(df: DataFrame) -> DataFrame:
    """``df``'s first row, or one row of NULLs when ``df`` is empty.

    For a report that must always return exactly one row, such as a total over a
    top-k selection.
    """
    spark = df.sparkSession
    anchor = spark.range(1).select(F.lit(1).alias("__anchor"))
    tagged = df.limit(1).withColumn("__anchor", F.lit(1))
    return anchor.join(tagged, "__anchor", "left").drop("__anchor")
