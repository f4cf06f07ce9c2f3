"""Access to the stored Parquet tables, one file or folder per table under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.session import work_dir


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``root``.

    The scan is lazy: projections and filters applied later are pushed into it.
    """
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(rows: DataFrame, label: str) -> DataFrame:
    """The same rows, written as Parquet under the session's shared folder and read back.

    This cuts the plan: lost executors cost no earlier step, and Spark knows the table's size
    when it chooses how to join it.
    """
    path = work_dir(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
