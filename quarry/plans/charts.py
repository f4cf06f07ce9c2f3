"""Film chart exports from stored chart pages (``chart_pages``)."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import charts as C
from quarry.session import work_dir
from quarry.sources.csv_files import read_csv, write_csv
from quarry.sources.keyed_tables import KeyedTable
from quarry.sources.tables import read_table, stored

log = logging.getLogger(__name__)


def pages(spark: SparkSession, root: str, cols=("page_id", "url", "html")) -> DataFrame:
    """Distinct stored pages (rows equal in page_id are copies)."""
    return read_table(spark, root, "chart_pages").select(*cols).dropDuplicates(["page_id"])


def export_jsonld(spark: SparkSession, page_rows: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Write JSON-LD film rows as headered CSV under ``out``; return them read back and
    the pages that gave no rows."""
    write_csv(C.jsonld_items(page_rows), f"{out}/items")
    rows = read_csv(spark, f"{out}/items", C.JSONLD_SCHEMA)
    return rows, page_rows.select("page_id").join(rows.select("page_id").distinct(), "page_id", "left_anti")


def chart_jsonld_export(spark: SparkSession, root: str) -> DataFrame:
    """Ranked film rows from each page's first JSON-LD list, exported as CSV and read back."""
    rows, empty = export_jsonld(spark, pages(spark, root, ("page_id", "html")), work_dir(spark, "chart-jsonld"))
    log.info("%d chart pages gave no film rows", empty.count())
    return rows


def export_list(spark: SparkSession, page_rows: DataFrame, out: str) -> DataFrame:
    """Write list items sorted by rank (missing ranks last) as headered CSV; read back.

    The items are stored before they are sorted, as a sort reads its input twice.
    """
    C.list_items(page_rows).write.parquet(f"{out}/parsed")
    ordered = spark.read.parquet(f"{out}/parsed").orderBy(F.col("rank").asc_nulls_last(), "page_id", "li_position")
    write_csv(ordered, f"{out}/items")
    return read_csv(spark, f"{out}/items", C.LIST_SCHEMA)


def chart_list_export(spark: SparkSession, root: str) -> DataFrame:
    """List items of each page with title, link id, rank, rating and votes, via CSV."""
    return export_list(spark, pages(spark, root), work_dir(spark, "chart-list"))


SIGHTING_SCHEMA = "item_id string, page_id long, fetched_at timestamp, rank int, title string, rating double, votes long"
FILM_SCHEMA = "item_id string, title string, rating double, votes long, first_seen timestamp, last_seen timestamp, snapshots long"


def merge_items(spark: SparkSession, page_rows: DataFrame, table: str) -> DataFrame:
    """Merge the JSON-LD items of ``page_rows`` into the film table stored at ``table``.

    Beside the films lie all sightings of a film on a page. A merge adds the new ones and renews the
    films only in the buckets that have some. Merging the same pages again, or in another order,
    therefore changes nothing. Films are written first: if the merge breaks off
    after them, the sightings are still new the next time.
    """
    items = C.jsonld_items(page_rows.select("page_id", "html")).join(page_rows.select("page_id", "fetched_at"), "page_id")
    seen = items.select(C.item_id("url").alias("item_id"), "page_id", "fetched_at", "rank", "title", "rating", "votes")
    found = stored(seen.where(F.col("item_id").isNotNull()).dropDuplicates(["item_id", "page_id", "rank"]), "sightings")
    sightings = KeyedTable(spark, f"{table}/sightings", SIGHTING_SCHEMA, ["item_id"])
    films = KeyedTable(spark, f"{table}/films", FILM_SCHEMA, ["item_id"])
    new = stored(found.join(sightings.read(sightings.touched(found)), ["item_id", "page_id", "rank"], "left_anti").select(found.columns), "new-sightings")
    if touched := sightings.touched(new):
        films.replace(C.latest_items(sightings.read(touched).unionByName(new)), touched)
        sightings.append(new)
    return films.read()


def chart_items_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge every snapshot's JSON-LD items into one film table keyed by film id."""
    table = work_dir(spark, "films")
    rows = pages(spark, root, ("page_id", "fetched_at", "html"))
    merge_items(spark, rows, table)
    return merge_items(spark, rows, table)


def chart_rank_moves(spark: SparkSession, root: str) -> DataFrame:
    """How many places each film gained or lost from one snapshot of a chart to the next.

    The ranks are written first, as they are read twice and each page should be parsed once.
    """
    path = work_dir(spark, "chart-ranks")
    items = C.jsonld_items(pages(spark, root, ("page_id", "html")))
    items.select("page_id", C.item_id("url").alias("item_id"), "rank").write.parquet(path)
    return C.rank_moves(pages(spark, root, ("page_id", "url", "fetched_at")), spark.read.parquet(path))
