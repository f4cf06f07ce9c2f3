"""Jobs that write and read back, with expected values written by hand."""

from __future__ import annotations

import logging
import random
import re
from decimal import Decimal

import pytest

from quarry.operators import sales as S
from quarry.session import require_local, work_dir

LINE = "customer_id long, product_category string, order_date string, sales string"


def _save(spark, name, rows, schema, parts=1):
    root = work_dir(spark, "test-tables")
    spark.createDataFrame(rows, schema).repartition(parts).write.parquet(f"{root}/{name}.parquet")
    return root


def _lines(text):
    """Number, offset and text of each line; every line end counts as one character."""
    lines, at = re.split("\r\n|\r|\n", text), 0
    for number, line in enumerate(lines[: -1 if lines[-1] == "" else None], 1):
        yield number, at, line
        at += len(line) + 1


def test_shares_are_rounded_once(spark):
    rows = [(1, "a", "2019-01-01", "12344999.99"), (1, "b", "2019-01-01", "87655000.01"), (1, "c", "2018-01-01", "5")]
    got = {r[0]: r[2] for r in S.category_contribution(spark.createDataFrame(rows, LINE), 2019).collect()}
    assert got == {"a": Decimal("12.34"), "b": Decimal("87.66")}


def test_mean_of_means_is_rounded_once(spark):
    # The mean of "a" is 1.0099999950 and that of "b" 1, so their mean is just under 1.005.
    rows = [(1, "a", None, "1.01")] * 1999 + [(1, "a", None, "1.00")] + [(1, "b", None, "1.00")]
    assert S.mean_of_category_means(spark.createDataFrame(rows, LINE)).first()[0] == Decimal("1.00")


def _arrive(spark, folder, rows, schema, parts=1):
    spark.createDataFrame(rows, schema).repartition(parts).write.mode("append").parquet(folder)


def test_clusters_need_a_shared_folder():
    require_local("local[4]")
    for master in ("yarn", "spark://host:7077", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="share"):
            require_local(master)
