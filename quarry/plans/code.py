"""Reports over stored Python source files (``code_files``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import code as C
from quarry.operators.code_style import audit_style
from quarry.sources.tables import read_table


def code_parse_profile(spark: SparkSession, root: str) -> DataFrame:
    """Which files parse, and syntax-tree node counts per kind for each parsed file."""
    return C.profile_files(read_table(spark, root, "code_files"))


def function_complexity(spark: SparkSession, root: str) -> DataFrame:
    """Cyclomatic complexity and letter rank of every function."""
    return C.complexity(read_table(spark, root, "code_files"))


def code_style_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every line of the source files that breaks the coding standard, with the broken rule."""
    return audit_style(read_table(spark, root, "code_files"))
