"""Ranking and running windows over a whole table without a single-partition window.

A window with no PARTITION BY moves every row to one task, and one by department moves a whole
department. :func:`order_positions` gives the same numbers from counts instead:

1. A histogram counts the rows of each value. Rows are combined before the shuffle, so a value that
   half of the table has costs no more than any other.
2. Rank, dense rank, rows and sum up to and including ties depend on the value alone. They are
   running totals over the histogram, which is cut into ranges of values where it is long itself.
3. Only the row number depends on the row. Rows are numbered among those of their value. A value
   with more than ``max_rows`` rows is first cut into pieces by quantiles of the tie-breaker.

No window holds more than ``max_rows`` rows, however many a value or a group has, unless more rows
than that share a value and a tie-breaker.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from quarry.sources.tables import stored

#: Rows that one window of a ranking may hold.
MAX_ROWS = 2_000_000
#: Places of a running position that one task looks back or ahead in.
ROWS_PER_BLOCK = 1_000_000


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    renamed = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"__r_{k}" for k in keys])


def _pieces_of_ties(df: DataFrame, value: str, tiebreak: str, keys: list[str], max_rows: int) -> DataFrame:
    """``df`` with ``__piece``: which part of the rows of its value a row is in, by the tie-breaker.

    Pieces are aimed at less than half of ``max_rows``, as only every so many of the common
    quantiles serve as cuts of a value. There are fewer cuts than twice the rows over the aim.
    """
    aim = max(1, int(0.45 * max_rows))
    counts = df.groupBy(*keys, value).agg(F.count("*").alias("__rows"))
    most = counts.agg(F.max("__rows")).first()[0] or 0
    if most <= max_rows:
        return df.withColumn("__piece", F.lit(0))
    crowded = stored(counts.where(F.col("__rows") > max_rows), "crowded-values")
    pieces = ceil(most / aim)
    quantiles = F.percentile_approx(tiebreak, [i / pieces for i in range(1, pieces)], max(10_000, 50 * pieces))
    own = F.ceil(F.col("__rows") / aim)
    cuts = _null_safe_join(df, F.broadcast(crowded), [*keys, value]).groupBy(*keys, value, "__rows").agg(quantiles.alias("__all"))
    chosen = F.filter("__all", lambda _, i: F.floor((i + 1) * own / pieces) > F.floor(i * own / pieces))
    cut = _null_safe_join(df, F.broadcast(cuts.select(*keys, value, chosen.alias("__cuts"))), [*keys, value], "left")
    passed = F.when(F.col(tiebreak).isNull(), F.size("__cuts")).otherwise(F.size(F.filter("__cuts", lambda c: c < F.col(tiebreak))))
    return cut.withColumn("__piece", F.when(F.col("__cuts").isNull(), 0).otherwise(passed)).drop("__cuts")


def _running_counts(counts: DataFrame, value: str, keys: list[str], descending: bool, nulls_first: bool, max_rows: int) -> DataFrame:
    """The histogram with running totals: rows ahead of the value and of the piece, rows, sum and values through it, and rows of the group."""
    v = F.col(value)
    ranges = ceil(counts.count() / max_rows)
    cuts = counts.agg(F.percentile_approx(value, [i / ranges for i in range(1, ranges)], max(10_000, 50 * ranges))).first()[0] if ranges > 1 else None
    if cuts:
        points = F.array(*map(F.lit, sorted(set(cuts)))).cast(f"array<{counts.schema[value].dataType.simpleString()}>")
        place = F.size(F.filter(points, lambda c: c > v if descending else c < v))
    else:
        place = F.lit(0)
    ranged = counts.withColumn("__range", F.when(v.isNull(), -1 if nulls_first else ranges + 1).otherwise(place))

    order = {(True, True): v.desc_nulls_first(), (True, False): v.desc_nulls_last(), (False, True): v.asc_nulls_first(), (False, False): v.asc_nulls_last()}[descending, nulls_first]
    group = Window.partitionBy(*keys)
    ahead = group.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy(*keys, "__range").agg(F.sum("__rows").alias("__r"), F.sum("__sum").alias("__s"), F.count_distinct(F.struct(value)).alias("__v"))
    offsets = totals.select(
        *keys, "__range", *(F.coalesce(F.sum(c).over(ahead), F.lit(0)).alias(f"{c}_ahead") for c in ("__r", "__s", "__v")), F.sum("__r").over(group).alias("__n_rows")
    )
    inside = Window.partitionBy(*keys, "__range")
    through = inside.orderBy(order)
    same = Window.partitionBy(*keys, "__range", value)
    before = same.orderBy("__piece").rowsBetween(Window.unboundedPreceding, -1)
    numbered = ranged.withColumns(
        {
            "__through": F.sum("__rows").over(through),
            "__through_sum": F.sum("__sum").over(through),
            "__dense": F.dense_rank().over(through),
            "__tied": F.sum("__rows").over(same),
            "__pieces_ahead": F.coalesce(F.sum("__rows").over(before), F.lit(0)),
        }
    )
    found = _null_safe_join(numbered, offsets, [*keys, "__range"])
    ahead_of_value = F.col("__r_ahead") + F.col("__through") - F.col("__tied")
    return found.select(
        *keys,
        value,
        "__piece",
        ahead_of_value.alias("__ahead"),
        (ahead_of_value + F.col("__pieces_ahead")).alias("__piece_ahead"),
        (F.col("__r_ahead") + F.col("__through")).alias("__through_rows"),
        F.when(v.isNotNull(), F.col("__s_ahead") + F.col("__through_sum")).alias("__through_sum"),
        (F.col("__v_ahead") + F.col("__dense")).alias("__dense_rank"),
        "__n_rows",
    )


def _histogram(df: DataFrame, value: str, keys: list[str]) -> DataFrame:
    total = F.sum(value) if isinstance(df.schema[value].dataType, NumericType) else F.first(F.lit(None).cast("long"))
    counts = df.groupBy(*keys, value, "__piece").agg(F.count("*").alias("__rows"), total.alias("__sum"))
    return stored(counts, "histogram")


def order_positions(
    df: DataFrame,
    value: str,
    tiebreak: str | None = None,
    partition_by: Sequence[str] = (),
    descending: bool = True,
    nulls_first: bool = True,
    max_rows: int = MAX_ROWS,
    prefix: str = "_",
) -> DataFrame:
    """Add global ordering numbers for ``value`` within each ``partition_by`` group.

    Added columns (names start with ``prefix``):
    ``row_num`` 1..n in (value, tiebreak) order, when ``tiebreak`` is given, NULL ones last;
    ``rank`` 1 + rows strictly ahead; ``dense_rank`` 1 + distinct values ahead (NULL is
    one value); ``through_rows`` rows ahead or tied; ``through_sum`` sum of non-NULL
    values ahead or tied (NULL for NULL values, and for dates and times); ``n_rows`` the group size.
    NULL keys form one group. The value and the tie-breaker are numbers, dates or times.
    """
    keys = list(partition_by)
    rows = df.withColumn("__piece", F.lit(0)) if tiebreak is None else _pieces_of_ties(df, value, tiebreak, keys, max_rows)
    numbers = _running_counts(_histogram(rows, value, keys), value, keys, descending, nulls_first, max_rows)
    found = _null_safe_join(rows, numbers, [*keys, value, "__piece"])
    out = {"rank": F.col("__ahead") + 1} | {c: F.col(f"__{c}") for c in ("dense_rank", "through_rows", "through_sum", "n_rows")}
    if tiebreak is not None:
        tied = Window.partitionBy(*keys, value, "__piece").orderBy(F.col(tiebreak).asc_nulls_last())
        out["row_num"] = F.col("__piece_ahead") + F.row_number().over(tied)
    return found.select(*df.columns, *(c.alias(f"{prefix}{name}") for name, c in out.items()))


def ntile_of(position: Column, n_rows: Column, tiles: int) -> Column:
    """The tile (1..``tiles``) of a 1-based position among ``n_rows`` rows.

    With q = n div tiles and m = n mod tiles, the first m tiles hold q + 1 rows.
    """
    q = F.floor(n_rows / tiles)
    m = n_rows - q * tiles
    big = m * (q + 1)
    first = F.floor((position - 1) / (q + 1)) + 1
    rest = m + F.floor((position - big - 1) / F.when(q > 0, q)) + 1
    return F.when(position <= big, first).otherwise(rest).cast("int")


def shifted_value(positioned: DataFrame, value: str, pos: str, offset: int, default, name: str, block: int = ROWS_PER_BLOCK) -> DataFrame:
    """The ``value`` of the row ``offset`` places later (negative: earlier) by ``pos``.

    Positions run from 1 without gaps. They are cut into blocks, each an ordinary window, and the
    few rows that the neighbouring block looks at are sent there too. A missing row gives
    ``default``; an existing row whose value is NULL gives NULL.
    """
    block = max(block, abs(offset))
    home, reader = F.floor((F.col(pos) - 1) / block), F.floor((F.col(pos) - 1 - offset) / block)
    spread = positioned.select("*", home.alias("__home"), F.explode(F.array_distinct(F.array(home, reader))).alias("__block"))
    step = F.lead if offset > 0 else F.lag
    other = step(F.struct(F.col(value).alias("v")), abs(offset)).over(Window.partitionBy("__block").orderBy(pos))
    found = spread.withColumn("__other", other).where("__home = __block")
    filled = F.when(F.col("__other").isNull(), F.lit(default).cast(positioned.schema[value].dataType)).otherwise(F.col("__other.v"))
    return found.withColumn(name, filled).drop("__home", "__block", "__other")


def broadcast_aggregate(df: DataFrame, *aggs: Column) -> DataFrame:
    """Attach a one-row aggregate over the whole table to every row (broadcast)."""
    return df.crossJoin(F.broadcast(df.agg(*aggs)))


def group_aggregate(df: DataFrame, by: Sequence[str], *aggs: Column) -> DataFrame:
    """Attach a per-group aggregate to every row; NULL keys form one group.

    The group table is built by a partial then final aggregate, so a hot group never
    sits in one task, and joined back on the key.
    """
    keys = list(by)
    return _null_safe_join(df, df.groupBy(*keys).agg(*aggs), keys)


def exact_median(df: DataFrame, value: str) -> DataFrame:
    """One row: the median of the non-NULL values (mean of the two middle ones), found from the rows that each value has."""
    present = df.select(value, F.lit(0).alias("__piece")).where(F.col(value).isNotNull())
    counts = _running_counts(_histogram(present, value, []), value, [], False, False, MAX_ROWS)
    n, v = F.col("__n_rows"), F.col(value).cast("double")

    def at(place: Column) -> Column:
        return F.max(F.when((F.col("__ahead") < place) & (F.col("__through_rows") >= place), v))

    return counts.agg(((at(F.floor((n + 1) / 2)) + at(F.floor(n / 2) + 1)) / 2).alias("median"))
