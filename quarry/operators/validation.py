"""Record validation that routes rows instead of failing on the first bad one.

Validators add an ``errors`` array (empty when the row is valid) built from ordered
rule expressions; :func:`route` splits a validated table into accepted and rejected
outputs. :func:`assert_rows` keeps the fail-fast behaviour for hard invariants.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.columns import as_column


def error_list(rules: Sequence[tuple[str, Column]]) -> Column:
    """The names of the rules whose condition is true, in rule order."""
    flagged = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]
    return F.array_compact(F.array(*flagged))


def validate_domain(col, allowed: Sequence[str]) -> Column:
    """True when the value is exactly one of ``allowed`` (case-sensitive); NULL fails."""
    return F.coalesce(as_column(col).isin(list(allowed)), F.lit(False))


def validate_range(col, low=None, high=None) -> Column:
    """True when the value lies within inclusive bounds; NULL fails."""
    c = as_column(col)
    ok = c.isNotNull()
    if low is not None:
        ok = ok & (c >= low)
    if high is not None:
        ok = ok & (c <= high)
    return F.coalesce(ok, F.lit(False))


def full_match(col, pattern: str) -> Column:
    """True when the whole text matches; NULL for NULL text."""
    return as_column(col).rlike(rf"\A(?:{pattern})\z")


def route(df: DataFrame, errors: str = "errors") -> tuple[DataFrame, DataFrame]:
    """Split into (accepted rows without the errors column, rejected rows with it)."""
    accepted = df.where(F.size(errors) == 0).drop(errors)
    rejected = df.where(F.size(errors) > 0)
    return accepted, rejected


def assert_rows(df: DataFrame, condition: Column, message: str) -> DataFrame:
    """Fail the job with ``message`` when any row breaks ``condition``; else pass rows on.

    The check is a filter on ``assert_true``, so column pruning cannot remove it even
    when later steps read none of the columns involved.
    """
    check = F.assert_true(F.coalesce(condition, F.lit(True)), F.lit(message))
    return df.where(check.isNull())
