"""Passages that repeat across documents: seeds from winnowing, extended to whole windows.

A passage counts as repeated from WINDOW_WORDS words on. Each window of that length has one
anchor: the run of SEED_WORDS words in it with the smallest hash. Equal windows have equal anchors,
so only documents that share an anchor can share a window.

An anchor serves a stretch of consecutive windows. Where two documents agree on the whole stretch,
all of its windows match at once. Elsewhere the match ends within the stretch, and the anchor is
extended to both sides, window by window. Groups of copies are never compared pair by pair: every
document is held against the first one of its group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import utf8_texts
from quarry.sources.tables import read_table, stored

WINDOW_WORDS = 50
SEED_WORDS = 10

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BLOCK = 1 << 16


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spreads the high bits of a product over the whole number."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


class WordRuns:
    """Hashes of any run of a text's words, from running sums."""

    def __init__(self, words: list[bytes], second: bool = False):
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
        if second:
            hashes = _mixed(hashes)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * _powers(_BASE, len(words)), dtype=np.uint64)])
        self.shift = _powers(_BASE_INVERSE, len(words) + 1)

    def hashes(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """One hash for each run of words from ``first`` up to ``end``, the same wherever the run stands."""
        return _mixed((self.sums[end] - self.sums[first]) * self.shift[first])


def _anchors(runs: WordRuns, n_words: int, window: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash and position of the anchor of each window."""
    starts = np.arange(n_words - seed + 1)
    seeds = runs.hashes(starts, starts + seed)
    choices = sliding_window_view(seeds, window - seed + 1)
    at = np.concatenate([choices[i : i + _BLOCK].argmin(axis=1) for i in range(0, len(choices), _BLOCK)])
    at += np.arange(len(at))
    return seeds[at], at


def stretches(text: Column, window: int = WINDOW_WORDS, seed: int = SEED_WORDS) -> Column:
    """A list with each anchor of a text: its hash, the first and last window it serves, and the hash of all their words."""

    def found(texts: pa.Array) -> pa.Array:
        parts, sizes = [], []
        for raw in utf8_texts(texts):
            words = raw.split()
            if len(words) < window:
                sizes.append(0)
                continue
            runs = WordRuns(words)
            anchors, at = _anchors(runs, len(words), window, seed)
            first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
            last = np.concatenate([first[1:], [len(at)]]) - 1
            parts.append((anchors[first].view(np.int64), first, last, runs.hashes(first, last + window).view(np.int64)))
            sizes.append(len(first))
        columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.zeros(0, np.int64)] * 4
        kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int64())
        rows = pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["anchor", "first", "last", "words"])
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), rows)

    return F.arrow_udf(found, "array<struct<anchor:bigint, first:int, last:int, words:bigint>>")(text)


def window_hashes(text: Column, ranges: Column, window: int = WINDOW_WORDS) -> Column:
    """A list with each window in the given ranges of first words: its position and a hash of 128 bits."""

    def found(texts: pa.Array, wanted: pa.Array) -> pa.Array:
        parts, sizes = [], []
        for raw, spans in zip(utf8_texts(texts), wanted.to_pylist()):
            words = raw.split()
            at = np.unique(np.concatenate([np.arange(s["first"], s["last"] + 1) for s in spans]))
            parts.append((at, *(WordRuns(words, second).hashes(at, at + window).view(np.int64) for second in (False, True))))
            sizes.append(len(at))
        columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.zeros(0, np.int64)] * 3
        kinds = (pa.int32(), pa.int64(), pa.int64())
        rows = pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["at", "h1", "h2"])
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), rows)

    return F.arrow_udf(found, "array<struct<at:int, h1:bigint, h2:bigint>>")(text, ranges)


def _without(text: Column, ranges: Column, window: int) -> Column:
    """The number of words, the number inside the repeated windows, and the other words joined by spaces."""

    def kept(texts: pa.Array, repeated: pa.Array) -> pa.Array:
        rows = []
        for raw, spans in zip(utf8_texts(texts), repeated.to_pylist()):
            words = raw.split()
            edges = np.zeros(len(words) + 1, dtype=np.int64)
            for span in spans or ():
                edges[span["first"]] += 1
                edges[span["last"] + window] -= 1
            left = [w for w, depth in zip(words, np.cumsum(edges[:-1]).tolist()) if not depth] if spans else words
            rows.append({"n_words": len(words), "n_removed": len(words) - len(left), "kept_text": b" ".join(left).decode()})
        return pa.array(rows, pa.struct({"n_words": pa.int64(), "n_removed": pa.int64(), "kept_text": pa.string()}))

    return F.arrow_udf(kept, "struct<n_words:bigint, n_removed:bigint, kept_text:string>")(text, ranges)


def repeated_windows(texts: DataFrame, window: int = WINDOW_WORDS, seed: int = SEED_WORDS) -> DataFrame:
    """Rows ``id``, ``first``, ``last``: windows that also start in a text with a smaller id, as ranges of first words."""
    found = texts.select("id", F.explode(stretches(F.col("text"), window, seed)).alias("s")).select("id", "s.*")
    found = stored(found, "stretches")
    groups = found.groupBy("anchor").agg(
        F.min(F.struct("id", "words")).alias("leader"), F.max("id").alias("other"), F.min("words").alias("w1"), F.max("words").alias("w2")
    )
    shared = groups.where("other > leader.id").select(
        "anchor", F.col("leader.id").alias("leader"), F.col("leader.words").alias("leader_words"), F.expr("w1 <> w2").alias("differ")
    )
    seeds = stored(found.join(stored(shared, "anchors"), "anchor").select("id", "first", "last", "leader", "differ", F.expr("words = leader_words").alias("same")), "seeds")
    whole = seeds.where("same and id > leader").select("id", "first", "last")
    open_ends = seeds.where("differ and (not same or id = leader)").groupBy("id").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))
    windows = texts.join(open_ends, "id").select("id", F.explode(window_hashes(F.col("text"), F.col("ranges"), window)).alias("w")).select("id", "w.*")
    windows = stored(windows, "windows")
    owners = stored(windows.groupBy("h1", "h2").agg(F.min("id").alias("owner"), F.max("id").alias("other")).where("other > owner"), "owners")
    extended = windows.join(owners, ["h1", "h2"]).where("id > owner").select("id", F.col("at").alias("first"), F.col("at").alias("last"))
    return whole.union(extended)


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW_WORDS, seed: int = SEED_WORDS) -> DataFrame:
    """One row per row of ``docs``: the id, ``n_words``, ``n_removed`` and ``kept_text``.

    A word goes if it lies in a window of ``window`` words whose words also stand in a row of a
    document with a smaller id. A passage that repeats only within one document stays, as does
    its first document's copy. Ids identify texts; a repeated row is treated like the first, and
    rows with a null id are compared with none and stay whole. Null, empty and short texts lose
    nothing. Other columns of ``docs`` are not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = texts.where("id is not null")
    ranges = repeated_windows(known, window, seed).groupBy("id").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))
    marked = known.join(stored(ranges, "repeated"), "id", "left")
    marked = marked.union(texts.where("id is null").withColumn("ranges", F.lit(None).cast(marked.schema["ranges"].dataType)))
    return marked.select(F.col("id").alias(id_col), _without(F.col("text"), F.col("ranges"), window).alias("r")).select(id_col, "r.*")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's word counts and the SHA-256 of what is left without passages of earlier documents."""
    found = drop_repeated_passages(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
