"""Jobs without an SQL statement of their result, checked by round trips, restarts and brute force."""

from __future__ import annotations

import collections
import email
import json
from datetime import datetime

from pyspark.sql import functions as F
from quarry.plans import api, charts
from quarry.session import work_dir
from quarry.sources.keyed_tables import KeyedTable
from tests.conftest import same_rows


def test_film_merge_is_idempotent_and_order_free(spark, small):
    pages = charts.pages(spark, small, ("page_id", "fetched_at", "html"))
    once = charts.merge_items(spark, pages, work_dir(spark, "films-a"))
    table = work_dir(spark, "films-b")
    charts.merge_items(spark, pages.where(F.col("page_id") % 2 == 0), table)
    charts.merge_items(spark, pages.where(F.col("page_id") % 2 == 1), table)
    twice = charts.merge_items(spark, pages, table)
    assert same_rows(once.collect(), twice.collect())


def test_film_merge_writes_only_what_changed(spark, small):
    pages = charts.pages(spark, small, ("page_id", "fetched_at", "html"))
    table = work_dir(spark, "films-c")
    charts.merge_items(spark, pages, table)
    state = lambda: (KeyedTable(spark, f"{table}/films", charts.FILM_SCHEMA, ["item_id"]), KeyedTable(spark, f"{table}/sightings", charts.SIGHTING_SCHEMA, ["item_id"]))
    films, sightings = state()
    charts.merge_items(spark, pages, table)
    assert [t.files for t in state()] == [films.files, sightings.files]

    # A made-up page with one film.
    item = '{"item": {"url": "https://films.example/title/tt77/", "name": "New"}}'
    html = f'<script type="application/ld+json">{{"itemListElement": [{item}]}}</script>'
    page = spark.createDataFrame([(10**9, datetime(2030, 1, 1), html)], "page_id long, fetched_at timestamp, html string")
    got = {r.item_id: r.title for r in charts.merge_items(spark, page, table).collect()}
    newer_films, newer_sightings = state()
    assert got["tt77"] == "New" and len(got) == films.read().count() + 1
    assert len(newer_films.files - films.files) == 1 and len(films.files - newer_films.files) <= 1
    assert newer_sightings.files > sightings.files and len(newer_sightings.files - sightings.files) == 1


def test_keyed_table_ignores_unfinished_writes(spark):
    path = work_dir(spark, "keyed")
    table = KeyedTable(spark, path, "k string, v int", ["k"], buckets=3)
    table.append(spark.createDataFrame([("a", 1), (None, 2), ("b", 3)], "k string, v int"))
    # What a write that breaks off before its manifest is complete leaves behind.
    spark.createDataFrame([("a", 9)], "k string, v int").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{path}/manifests/1")
    again = KeyedTable(spark, path, "k string, v int", ["k"])
    assert again.buckets == 3 and sorted((r.k or "", r.v) for r in again.read().collect()) == [("", 2), ("a", 1), ("b", 3)]
    rows = spark.createDataFrame([("a", 5)], "k string, v int")
    again.replace(rows, again.touched(rows))
    assert ("a", 5) in {tuple(r) for r in KeyedTable(spark, path, "k string, v int", ["k"]).read().collect()}
