"""Catalog tables and views: create, describe, keyed append, view lifecycle."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.operators.validation import assert_rows


def create_table(spark: SparkSession, name: str, schema: StructType, path: str, replace: bool = False) -> DataFrame:
    """Create an external Parquet table ``name`` at ``path`` with a declared schema.

    Dropping an external table removes only its catalog entry, never its files.
    """
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    return spark.catalog.createTable(name, path=path, source="parquet", schema=schema)


def register_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Register existing Parquet data at ``path`` as the catalog table ``name``."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    return spark.catalog.createTable(name, path=path, source="parquet")


def describe_table(spark: SparkSession, name: str) -> DataFrame:
    """One row per column: 1-based position, name, lower-case type name, YES/NO nullability."""
    cols = spark.catalog.listColumns(name)
    rows = [(i + 1, c.name, c.dataType.lower(), "YES" if c.nullable else "NO") for i, c in enumerate(cols)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string, is_nullable string")


def read_through_view(df: DataFrame, cols: list[str]) -> DataFrame:
    """Define a temporary view projecting ``cols``, read it, and drop the view.

    The returned DataFrame is bound to the view's analysed plan, so it stays valid
    after the view is gone.
    """
    spark = df.sparkSession
    name = f"v_{uuid.uuid4().hex[:12]}"
    df.select(*cols).createOrReplaceTempView(name)
    try:
        return spark.table(name).select("*")
    finally:
        spark.catalog.dropTempView(name)


def check_unique_key(df: DataFrame, key: str) -> DataFrame:
    """Fail when ``key`` is NULL or repeated; otherwise return the repeated-key report (empty)."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return assert_rows(counts, F.col(key).isNotNull() & (F.col("n") == 1), f"{key} must be unique and not NULL")
