"""Whole-table ranking windows against Spark's own single-partition windows, on small
hand-made tables with ties, NULLs and one value holding most rows."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry.operators import windows as W
from tests.conftest import same_rows

# Made-up staff of three workshops, with one salary held twice.
EMPLOYEES = [
    (21, "Glass", 48), (22, "Glass", 31), (23, "Wood", 40), (24, "Wood", 40), (25, "Metal", 27), (26, "Metal", 36), (27, "Metal", 52),
]


def _table(spark, rows):
    return spark.createDataFrame(rows, "id long, dept string, v decimal(10,2)")


def _plain(df, by=()):
    base = Window.partitionBy(*by) if by else Window.partitionBy()
    order = base.orderBy(F.col("v").desc_nulls_first())
    strict = base.orderBy(F.col("v").desc_nulls_first(), "id")
    return df.select(
        "id",
        F.row_number().over(strict).alias("row_num"),
        F.rank().over(order).alias("rank"),
        F.dense_rank().over(order).alias("dense_rank"),
        F.count(F.lit(1)).over(order.rangeBetween(Window.unboundedPreceding, 0)).alias("through_rows"),
        F.sum("v").over(order.rangeBetween(Window.unboundedPreceding, 0)).alias("through_sum"),
    )


def _ours(df, by=(), max_rows=W.MAX_ROWS):
    pos = W.order_positions(df, "v", tiebreak="id", partition_by=list(by), max_rows=max_rows)
    sum_ = F.when(F.col("v").isNotNull(), F.col("_through_sum"))
    return pos.select("id", "_row_num", "_rank", "_dense_rank", "_through_rows", sum_)


def _cases():
    rng = random.Random(7)
    skewed = [(i, rng.choice(["a", "b", None]), Decimal(500) if i % 3 else Decimal(rng.randint(1, 40) * 100)) for i in range(600)]
    nulls = [(i, "x", None if i % 4 == 0 else Decimal(rng.randint(1, 5))) for i in range(200)]
    return {
        "employees": [(i, d, Decimal(v * 1000)) for i, d, v in EMPLOYEES],
        "hot_value": skewed,
        "nulls": nulls,
        "all_null": [(i, "x", None) for i in range(20)],
        "one_row": [(1, "x", Decimal(5))],
    }


@pytest.mark.parametrize("case", list(_cases()))
@pytest.mark.parametrize("by", [(), ("dept",)])
def test_positions_equal_plain_windows(spark, case, by):
    df = _table(spark, _cases()[case])
    want = _plain(df, by).collect()
    for max_rows in (W.MAX_ROWS, 7):
        assert same_rows(_ours(df, by, max_rows).collect(), want)


@pytest.mark.parametrize("descending, nulls_first", [(True, False), (False, True), (False, False)])
def test_other_orders(spark, descending, nulls_first):
    df = _table(spark, _cases()["nulls"])
    order = {"desc_nulls_last": (True, False), "asc_nulls_first": (False, True), "asc_nulls_last": (False, False)}
    name = next(k for k, v in order.items() if v == (descending, nulls_first))
    plain = df.select("id", F.row_number().over(Window.orderBy(getattr(F.col("v"), name)(), "id")))
    got = W.order_positions(df, "v", "id", descending=descending, nulls_first=nulls_first, max_rows=3).select("id", "_row_num")
    assert same_rows(got.collect(), plain.collect())


def test_tied_rows_are_cut_into_bounded_pieces(spark):
    """One value with half of a department, ids that come in bursts, and a value just above the bound."""
    rows = [(i * i, "a", Decimal(500)) for i in range(2000)] + [(-i, "a", Decimal(i)) for i in range(2000)] + [(i, "b", Decimal(1)) for i in range(110)]
    pieces = W._pieces_of_ties(_table(spark, rows), "v", "id", ["dept"], 100).groupBy("dept", "v", "__piece").count()
    sizes = [r["count"] for r in pieces.collect()]
    assert max(sizes) <= 100 and sum(sizes) == len(rows) and len(sizes) < 2000 + 100


def test_employee_example_values(spark):
    df = _table(spark, [(i, d, Decimal(v)) for i, d, v in EMPLOYEES])
    pos = {r.id: r for r in W.order_positions(df, "v", tiebreak="id").collect()}
    assert [pos[i]._rank for i in (23, 24, 26)] == [3, 3, 5]
    assert [pos[i]._dense_rank for i in (23, 24, 26)] == [3, 3, 4]
    assert pos[23]._through_sum == pos[24]._through_sum == Decimal(180)
    tiles = W.order_positions(df, "v", tiebreak="id").select("id", W.ntile_of(F.col("_row_num"), F.col("_n_rows"), 4).alias("t"))
    assert {r.id: r.t for r in tiles.collect()} == {27: 1, 21: 1, 23: 2, 24: 2, 26: 3, 22: 3, 25: 4}


def test_shifted_values_default_and_null(spark):
    df = _table(spark, [(1, "x", Decimal(3)), (2, "x", None), (3, "x", Decimal(1))])
    pos = W.order_positions(df, "v", tiebreak="id").select("id", "v", "_row_num")
    lag = {r.id: r.prev for r in W.shifted_value(pos, "v", "_row_num", -1, 0, "prev").collect()}
    assert lag == {2: Decimal(0), 1: None, 3: Decimal(3)}


@pytest.mark.parametrize("offset", [-7, -2, 1, 3])
def test_shifts_across_blocks(spark, offset):
    rows = spark.range(1, 24).selectExpr("id", "if(id % 5 = 0, null, id * 10) as v")
    got = {r.id: r.o for r in W.shifted_value(rows, "v", "id", offset, -1, "o", block=4).collect()}
    assert got == {i: -1 if not 1 <= i + offset <= 23 else None if (i + offset) % 5 == 0 else (i + offset) * 10 for i in range(1, 24)}


def test_exact_median(spark):
    df = _table(spark, [(i, "x", None if v is None else Decimal(v)) for i, v in enumerate([5, 1, 9, 7, None])])
    assert W.exact_median(df, "v").first().median == 6.0
    odd = _table(spark, [(i, "x", Decimal(v)) for i, v in enumerate([5, 1, 9])])
    assert W.exact_median(odd, "v").first().median == 5.0
