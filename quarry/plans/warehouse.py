"""The reporting database: one namespace of typed tables, filled from all raw business sources in one run."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.operators.validation import route
from quarry.plans import api, charts, forms, payroll, storage
from quarry.session import work_dir
from quarry.sources import catalog
from quarry.sources.tables import read_table
from quarry.sources.workbooks import sheet_rows

NAMESPACE = "reporting"
TABLES = ("sales", "staff", "payroll", "people", "films", "quotes")
SOURCES_AT_ONCE = 3


def _sources(spark: SparkSession, root: str, out: str) -> list[Callable[[], dict[str, DataFrame]]]:
    """The rows of each table, and those that are kept aside, by steps that don't need each other."""

    def sales() -> dict[str, DataFrame]:
        good, rejected = route(storage.stored_sales(spark, root))
        return {"sales": good, "rejected_sales": rejected}

    def staff() -> dict[str, DataFrame]:
        rows, outcomes = storage.append_staff(spark, read_table(spark, root, "staff"), read_table(spark, root, "staff_inserts"), f"{out}/keyed-staff")
        return {"staff": rows, "rejected_staff": outcomes.where("outcome <> 'accepted'")}

    return [
        sales,
        staff,
        lambda: {"films": charts.merge_items(spark, charts.pages(spark, root, ("page_id", "fetched_at", "html")), f"{out}/film-history")},
        lambda: {"payroll": payroll.typed_employees(sheet_rows(read_table(spark, root, "payroll_books"), payroll.SHEET))},
        lambda: {"people": forms.signup_register(spark, root)},
        lambda: {"quotes": api.quote_daily_bars(spark, root)},
    ]


def warehouse_build(spark: SparkSession, root: str, namespace: str = NAMESPACE) -> DataFrame:
    """Fill all tables of ``namespace`` and count their rows.

    The tables of an earlier run are replaced in the catalog. Their files stay where they are, so readers
    that have begun can end. Sales and staff rows that break a rule are kept in tables of their own.
    """
    out = work_dir(spark, namespace)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION '{out}/database'")

    def write(source: Callable[[], dict[str, DataFrame]]) -> dict[str, StructType]:
        tables = source()
        for name, rows in tables.items():
            rows.write.parquet(f"{out}/{name}")
        return {name: rows.schema for name, rows in tables.items()}

    # Jobs with few tasks leave cores idle, which those of other sources use meanwhile.
    with ThreadPoolExecutor(SOURCES_AT_ONCE) as pool:
        written = list(pool.map(write, _sources(spark, root, out)))
    for name, schema in (table for tables in written for table in tables.items()):
        catalog.create_table(spark, f"`{namespace}`.{name}", schema, f"{out}/{name}", replace=True)
    counts = [spark.table(f"`{namespace}`.{name}").agg(F.lit(name).alias("table_name"), F.count("*").alias("loaded_rows")) for name in TABLES]
    result = counts[0]
    for count in counts[1:]:
        result = result.union(count)
    return result
