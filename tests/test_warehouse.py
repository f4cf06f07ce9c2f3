"""The keyed append, its index, and the reporting database. All rows are made up."""

from __future__ import annotations
from threading import Barrier

from quarry.plans import warehouse
from quarry.session import work_dir
from quarry.sources.key_index import KeyIndex

KEYS = [0, 1, 7, 8, 32767, 32768, 32769, 65536, -1, -32768, -32769, 2**40, 2**62]


def test_index_knows_exactly_its_keys(spark):
    index = KeyIndex(spark, work_dir(spark, "keys"))
    probes = spark.createDataFrame([(k + d,) for k in KEYS for d in (-2, -1, 0, 1, 2, 8)] + [(None,)], "k long")
    assert not any(r.known for r in index.mark(probes, "k", "known").collect())
    for part in (KEYS[:6], KEYS[4:]):
        index.add(spark.createDataFrame([(k,) for k in part] + [(None,)], "k long"))
    again = KeyIndex(spark, index.bitmaps.path)
    assert all(r.known == (r.k in KEYS) for r in again.mark(probes, "k", "known").collect())


def test_sources_are_written_side_by_side(spark, monkeypatch):
    both = Barrier(2, timeout=60)

    def source(name):
        both.wait()
        return {name: spark.range(3)}

    monkeypatch.setattr(warehouse, "_sources", lambda *_: [lambda: source("a"), lambda: source("b")])
    monkeypatch.setattr(warehouse, "TABLES", ("a", "b"))
    assert {r.table_name: r.loaded_rows for r in warehouse.warehouse_build(spark, "", "side_by_side_test").collect()} == {"a": 3, "b": 3}
