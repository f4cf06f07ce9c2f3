"""How the filters of a cleaning pipeline interact: what each removes in every order of them.

Each document becomes a word of 32 bits, one for each set of the five filters, that is set if the
document survives that set. Counting the bits by position gives the survivors of all sets at once,
and these numbers hold everything about all 120 orders.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.words import utf8_texts
from quarry.sources.tables import read_table, stored

#: A: too few words, B: too few distinct words, C: too many capitals, D: odd marks, E: copy of a text with a smaller id.
FILTERS = "ABCDE"
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITALS_PERCENT = 5

_SETS = 1 << len(FILTERS)
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_ODD_MARKS = b"#$%&*|"
#: For each set of failed filters, the word whose bit s is set if none of them is in the set s.
_SURVIVAL = np.array([sum(1 << s for s in range(_SETS) if not s & failed) for failed in range(_SETS)], np.uint32)


def _failed(raw: bytes) -> int:
    words = raw.split()
    capitals, points = (len(raw) - len(raw.translate(None, x)) for x in (_CAPITALS, _CONTINUATION_BYTES))
    return (
        (len(words) < MIN_WORDS)
        | (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words)) << 1
        | (100 * capitals > MAX_CAPITALS_PERCENT * (len(raw) - points)) << 2
        | (len(raw) > len(raw.translate(None, _ODD_MARKS))) << 3
    )


def failed_filters(text: Column) -> Column:
    """The filters A to D that a text fails, one bit for each. Null is an empty text."""
    return F.arrow_udf(lambda texts: pa.array(map(_failed, utf8_texts(texts)), pa.int32()), "int")(text)


def positional_popcounts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit ``words`` have each bit set.

    Carry-save adders turn three words of one weight into a word of sums and one of carries, which
    weighs twice as much, for all 32 positions at once. At most two words of each weight are left.
    """
    counts, weight = np.zeros(32, np.int64), 1
    while len(words):
        carries = [words[:0]]
        while (n := len(words) // 3):
            a, b, c = words[: 3 * n].reshape(3, n)
            carries.append(a & b | (a ^ b) & c)
            words = np.concatenate([a ^ b ^ c, words[3 * n :]])
        counts += weight * (words[:, None] >> np.arange(32, dtype=np.uint32) & 1).sum(axis=0, dtype=np.int64)
        words, weight = np.concatenate(carries), 2 * weight
    return counts


def _survivors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = batch["part"].dictionary_encode()
        places, words = parts.indices.to_numpy(), _SURVIVAL[batch["failed"].to_numpy()]
        classes = [np.ones(len(words), bool), *(batch[c].to_numpy(zero_copy_only=False) for c in ("good", "toxic"))]
        order = np.argsort(places, kind="stable")
        cuts = np.flatnonzero(np.diff(places[order])) + 1
        counts = [[positional_popcounts(words[rows[chosen[rows]]]) for rows in np.split(order, cuts) if len(rows)] for chosen in classes]
        yield pa.RecordBatch.from_arrays([parts.dictionary, *(pa.array(c, pa.list_(pa.int64())) for c in counts)], ["part", "total", "good", "toxic"])


def _steps() -> str:
    """Every step of every order: its filter, and the filters applied before and with it, as JSON."""
    rows = []
    for order in permutations(FILTERS):
        bits = [1 << FILTERS.index(f) for f in order]
        rows += [{"filter_order": "".join(order), "step": i + 1, "bit": b, "before": sum(bits[:i])} for i, b in enumerate(bits)]
    return json.dumps(rows)


def filter_interactions(docs: DataFrame, labels: DataFrame, part_col: str = "source", text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """One row for each part, order of the filters and step, with what the step's filter does there.

    ``kept`` and ``removed`` count documents after and in the step, ``redundant`` those that fail its
    filter but went before, ``unique_fails`` those that fail no other filter, ``good_lost`` and
    ``toxic_lost`` the removed ones that ``labels`` marks so, and ``shapley`` the filter's removed
    documents summed over all orders.

    Every row of ``docs`` counts, repeated ones too. Only a smaller id makes a copy, so rows with the same
    id are no copies of each other, and rows without an id neither are nor have copies. A null
    text is empty; a null part is the part ''. An id with several labels has the marks of all. An empty table gives no rows.
    """
    text = F.coalesce(text_col, F.lit(""))
    judged = docs.select(
        F.col(id_col).alias("id"), F.coalesce(part_col, F.lit("")).alias("part"), failed_filters(F.col(text_col)).alias("tests"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("content")
    )
    judged = stored(judged, "filter-audit")
    # Stored, so that the join below starts from two plain shuffles, of which Spark splits a text with very many copies.
    copied = stored(judged.groupBy("content").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "filter-audit-copies")
    marks = labels.groupBy(F.col(id_col).alias("id")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    copy = F.coalesce(F.col("id") > F.col("first"), F.lit(False))
    known = judged.join(copied, "content", "left").withColumn("failed", F.col("tests") + F.when(copy, 16).otherwise(0)).join(marks, "id", "left")
    found = known.select("part", "failed", *(F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")))
    partial = found.mapInArrow(_survivors, "part string, total array<long>, good array<long>, toxic array<long>")
    sums = partial.groupBy("part").agg(*(F.array(*(F.sum(F.get(c, F.lit(s))) for s in range(_SETS))).alias(c) for c in ("total", "good", "toxic")))

    steps = F.from_json(F.lit(_steps()), "array<struct<filter_order:string,step:int,bit:int,before:int>>")
    every = sums.select("*", F.inline(steps))
    before, after, bit = F.col("before"), F.col("before") + F.col("bit"), F.col("bit")
    lost = {c: F.get(c, before) - F.get(c, after) for c in ("total", "good", "toxic")}
    fails = F.get("total", F.lit(0)) - F.get("total", bit)
    return every.select(
        "part",
        "filter_order",
        "step",
        F.get("total", after).alias("kept"),
        lost["total"].alias("removed"),
        (fails - lost["total"]).alias("redundant"),
        (F.get("total", F.lit(_SETS - 1) - bit) - F.get("total", F.lit(_SETS - 1))).alias("unique_fails"),
        lost["good"].alias("good_lost"),
        lost["toxic"].alias("toxic_lost"),
        F.sum(lost["total"]).over(Window.partitionBy("part", "bit")).alias("shapley"),
    )


def document_filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """The filters' effects on the stored documents of each source."""
    return filter_interactions(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
