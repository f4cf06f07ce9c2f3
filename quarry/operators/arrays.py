"""Array transforms within a row: profiles, map/filter/fold, rotation and edits.

All are built-in higher-order functions, evaluated on the JVM; positions exposed to
callers are 0-based.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.columns import as_column


def collect_sorted(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Per non-NULL ``key``, the non-NULL ``value``s sorted ascending (repeats kept).

    A key whose values are all NULL gets an empty array.
    """
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.array_sort(F.collect_list(value)).alias(name))


def profile(col) -> dict[str, Column]:
    """First, last, length, 0-based index and count of 1, reversed and descending copies."""
    q = as_column(col)
    pos = F.array_position(q, 1)
    return {
        "first": F.try_element_at(q, F.lit(1)),
        "last": F.try_element_at(q, F.lit(-1)),
        "length": F.size(q).cast("int"),
        "one_index": F.when(pos > 0, pos - 1).cast("int"),
        "one_count": F.size(F.filter(q, lambda x: x == 1)).cast("int"),
        "reversed_q": F.reverse(q),
        "sorted_desc": F.sort_array(q, asc=False),
    }


def map_filter_fold(col) -> dict[str, Column]:
    """Squares, even elements, and the product (1 when empty, NULL past 64 bits)."""
    q = as_column(col)
    return {
        "squares": F.transform(q, lambda x: x.cast("bigint") * x.cast("bigint")),
        "evens": F.filter(q, lambda x: F.pmod(x, F.lit(2)) == 0),
        "product": F.aggregate(q, F.lit(1).cast("bigint"), lambda acc, x: F.try_multiply(acc, x.cast("bigint"))),
    }


def rotate_left(col, k: int) -> Column:
    """Element i is element (i + k) mod length; an empty array stays empty."""
    q = as_column(col)
    return F.transform(q, lambda x, i: F.element_at(q, (F.pmod(i + k, F.size(q)) + 1).cast("int")))


def edit(col, op: str, *args) -> Column:
    """List edits: append(v), insert(i, v), replace(i, v), remove_first(v), pop(), clear().

    Indexes are 0-based. ``remove_first`` drops only the first match; ``pop`` drops the
    last element; out-of-range indexes leave the array unchanged.
    """
    q = as_column(col)
    if op == "append":
        return F.array_append(q, F.lit(args[0]))
    if op == "insert":
        i, v = args
        head = F.slice(q, 1, i) if i > 0 else F.filter(q, lambda x: F.lit(False))
        return F.concat(head, F.array(F.lit(v)), F.slice(q, i + 1, F.greatest(F.size(q), F.lit(1))))
    if op == "replace":
        i, v = args
        return F.transform(q, lambda x, j: F.when(j == i, F.lit(v)).otherwise(x))
    if op == "remove_first":
        pos = F.array_position(q, args[0])
        return F.when(pos == 0, q).otherwise(
            F.concat(F.slice(q, 1, (pos - 1).cast("int")), F.slice(q, (pos + 1).cast("int"), F.greatest(F.size(q), F.lit(1))))
        )
    if op == "pop":
        return F.slice(q, 1, F.greatest(F.size(q) - 1, F.lit(0)))
    if op == "clear":
        return F.filter(q, lambda x: F.lit(False))
    raise ValueError(f"unknown edit {op}")
