"""Boilerplate lines of a site: lines that stand on a large share of its pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import work_dir
from quarry.sources.tables import read_table

#: A line on more than this share of a site's pages is boilerplate. Headers that a site puts on a tenth
#: of its pages are well above it, short lines that come up by chance on one page in thirty below ...
MAX_PAGE_SHARE = 0.06
#: ... if it stands on a second page at least. On a site of one page, every line has the whole share.
MIN_PAGES = 2


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(" \t\r")))


def _has_text(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r")) != ""


def site_boilerplate(pages: DataFrame, max_page_share: float = MAX_PAGE_SHARE, min_pages: int = MIN_PAGES) -> DataFrame:
    """Per ``site`` the hashes of its boilerplate lines, in ``boilerplate``.

    Pages of a site with the same text count once: copies of a page don't make its lines
    boilerplate. The share decides on sites of every size.
    """
    keys = F.array_distinct(F.transform(F.filter(F.split("text", "\n"), _has_text), _line_key))
    once = pages.groupBy("site", F.xxhash64("text").alias("page")).agg(F.first(keys).alias("lines"))
    counted = once.select("site", F.explode(F.concat(F.array(F.lit(None).cast("long")), F.coalesce("lines", F.array().cast("array<long>")))).alias("line"))
    counts = counted.groupBy("site", "line").agg(F.count("*").alias("pages"))
    totals = counts.where("line is null").select("site", F.col("pages").alias("total"))
    frequent = counts.where((F.col("pages") >= min_pages) & F.col("line").isNotNull()).alias("l").join(totals.alias("t"), F.expr("l.site <=> t.site"))
    return frequent.where(F.col("pages") > max_page_share * F.col("total")).groupBy("l.site").agg(F.collect_list("line").alias("boilerplate"))


def drop_site_lines(
    docs: DataFrame, site_col: str = "source", text_col: str = "text", max_page_share: float = MAX_PAGE_SHARE, min_pages: int = MIN_PAGES
) -> DataFrame:
    """``docs`` with boilerplate lines removed from the texts, and the number removed in ``lines_dropped``.

    A line is compared without white space at its ends; blank lines stay. Every row and column
    stays; a null text stays null with no line dropped, and rows with a null site form one site.
    A column called ``lines_dropped`` is replaced. The lines of all sites are written to the shared
    folder first, so that Spark knows their size when it chooses how to join.
    """
    path = work_dir(docs.sparkSession, "site-lines")
    pages = docs.select(F.col(site_col).alias("site"), F.col(text_col).alias("text"))
    site_boilerplate(pages, max_page_share, min_pages).write.parquet(path)
    found = docs.sparkSession.read.parquet(path).select(F.col("site").alias("__site"), F.col("boilerplate").alias("__boilerplate"))
    joined = docs.join(found, docs[site_col].eqNullSafe(found["__site"]), "left")
    lines = F.split(docs[text_col], "\n")
    kept = F.filter(lines, lambda line: ~(_has_text(line) & F.array_contains("__boilerplate", _line_key(line))))
    marked = joined.withColumn("__kept", F.when(F.col("__boilerplate").isNotNull(), kept))
    dropped = F.coalesce(F.size(lines) - F.size("__kept"), F.lit(0)).cast("long")
    cleaned = marked.withColumn("lines_dropped", F.when(F.col("__kept").isNull(), F.lit(0).cast("long")).otherwise(dropped))
    return cleaned.withColumn(text_col, F.coalesce(F.array_join("__kept", "\n"), F.col(text_col))).drop("__site", "__boilerplate", "__kept")


def documents_without_site_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text without the boilerplate lines of its source."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return drop_site_lines(docs).select("doc_id", "source", "lines_dropped", "text")
