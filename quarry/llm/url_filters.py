"""Page filters by address: rules for sites and paths, then an exact list of unwanted hosts.

The list is held as a cascade of Bloom filters. The first filter encodes the listed keys. The second
one encodes the other keys of the collection that pass the first by mistake, the third the listed
keys that pass the second, and so on until no mistake is left. As every key of the collection took
part, the answers are exact, and judging a page needs no join.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table, stored

#: Keys of the collection that one cascade covers, on average. One task builds it.
KEYS_PER_CASCADE = 1_000_000
#: Bytes of filters that are broadcast at once. Larger lists take several passes over the rows.
MAX_BROADCAST_BYTES = 64_000_000

#: Parts of host names, between dots and hyphens, that mark gambling, adult, drug, advertising and spam sites.
UNWANTED_HOST_WORDS = ("ads", "adult", "bet", "bets", "betting", "casino", "gambling", "lottery", "pills", "poker", "porn", "sex", "slots", "spam", "xxx")


class Rule(NamedTuple):
    """A verdict for a host with all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


PAGE_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, with A to Z in lower case; empty if there is no ``://``."""
    host = F.regexp_extract(url, "://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to a query or fragment; empty if there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does. The first of equally long ones wins."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(reversed(rules), key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _places(keys: np.ndarray, level: int, hashes: int, bits: int) -> np.ndarray:
    """The bits that each key sets in a filter, one row for each hash. Levels hash differently."""
    start = (keys[0] ^ np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
    step = (keys[1] + np.uint64(level)) * np.uint64(0x94D049BB133111EB) | np.uint64(1)
    start, step = start ^ start >> np.uint64(31), step ^ step >> np.uint64(32)
    return (start + np.arange(hashes, dtype=np.uint64)[:, None] * step) % np.uint64(bits)


def _passes(table: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (table[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1).all(axis=0)


def build_cascade(keys: np.ndarray, listed: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """The levels, each with its number of hashes and its bits. ``keys`` has two rows of 64-bit hashes.

    The first level lets about as many other keys pass as are listed, and each further one half of
    what it sees, which keeps the whole small.
    """
    levels: list[tuple[int, np.ndarray]] = []
    encoded, others = keys[:, listed], keys[:, ~listed]
    rate = min(0.5, 0.7 * encoded.shape[1] / max(1, others.shape[1]))
    while encoded.shape[1]:
        hashes = max(1, round(-np.log2(rate)))
        size = int(encoded.shape[1] * hashes / np.log(2) / 8) + 1
        places = _places(encoded, len(levels), hashes, size * 8)
        table = np.zeros(size * 8, bool)
        table[places] = True
        levels.append((hashes, np.packbits(table, bitorder="little")))
        mistaken = _passes(levels[-1][1], _places(others, len(levels) - 1, hashes, size * 8))
        encoded, others, rate = others[:, mistaken], encoded, 0.5
    return levels


def in_cascade(levels: list[tuple[int, np.ndarray]], keys: np.ndarray) -> np.ndarray:
    """Which keys are listed. The first level that a key fails tells: a listed key never fails an even one."""
    listed, left = np.full(keys.shape[1], len(levels) % 2 == 1), np.arange(keys.shape[1])
    for level, (hashes, table) in enumerate(levels):
        passed = _passes(table, _places(keys[:, left], level, hashes, len(table) * 8))
        listed[left[~passed]] = level % 2 == 1
        left = left[passed]
    return listed


def _hashes(rows: pd.DataFrame) -> np.ndarray:
    return rows[["h1", "h2"]].to_numpy(np.int64).T.astype(np.uint64)


def _hashed(rows: DataFrame, key: Column) -> DataFrame:
    return rows.withColumns({"h1": F.xxhash64(key), "h2": F.xxhash64(F.lit("second"), key)})


def mark_listed(
    rows: DataFrame,
    key_col: str,
    listed: DataFrame,
    listed_col: str = "listed",
    keys_per_cascade: int = KEYS_PER_CASCADE,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """``rows`` with whether their key is among those of ``listed``, a table of one column.

    All distinct keys of ``rows`` are spread evenly over cascades of about ``keys_per_cascade``
    keys. Filters are broadcast up to ``max_broadcast_bytes`` at a time (or one cascade, if it alone
    is larger); each further lot takes another pass over the rows that it judges. Null keys are
    never listed, and listed keys that no row has don't matter. All rows and columns stay; a column
    with the name of the result is replaced.
    """
    spark = rows.sparkSession
    theirs = rows.select(F.col(key_col).alias("key"), F.lit(True).alias("present"), F.lit(False).alias("listed"))
    given = listed.toDF("key").select("key", F.lit(False).alias("present"), F.lit(True).alias("listed"))
    flags = _hashed(theirs.union(given).where("key is not null"), F.col("key")).groupBy("h1", "h2").agg(F.max("present").alias("present"), F.max("listed").alias("listed"))
    keys = stored(flags.where("present").drop("present"), "url-keys")
    count = max(1, -(-keys.count() // keys_per_cascade))
    part = F.pmod("h1", F.lit(count)).cast("int")

    def levels(found: pd.DataFrame) -> pd.DataFrame:
        built = build_cascade(_hashes(found), found["listed"].to_numpy(bool))
        place = int(found["h1"].iloc[0] % count)
        return pd.DataFrame([(place, i, h, t.tobytes()) for i, (h, t) in enumerate(built)], columns=["part", "level", "hashes", "bits"])

    cascades = stored(keys.groupBy(part.alias("part")).applyInPandas(levels, "part int, level int, hashes int, bits binary"), "url-cascades")
    sizes = dict(cascades.groupBy("part").agg(F.sum(F.octet_length("bits"))).collect())
    filled, lots = 0, []
    for i in range(count):
        filled += sizes.get(i, 0)
        if not lots or filled > max_broadcast_bytes:
            filled = sizes.get(i, 0)
            lots.append(i)
    marked = None
    for first, end in zip(lots, [*lots[1:], count]):
        table = cascades.where(F.col("part").between(first, end - 1)).orderBy("part", "level").collect()
        held = {p: [(r.hashes, np.frombuffer(r.bits, np.uint8)) for r in found] for p, found in groupby(table, key=lambda r: r.part)}
        chosen = _hashed(rows.select(F.struct("*").alias("row"), F.col(key_col).alias("key")), F.col("key")).where(part.between(first, end - 1))
        answer = _membership(spark.sparkContext.broadcast(held), count)
        lot = chosen.select("row", (F.col("key").isNotNull() & answer("h1", "h2")).alias("listed"))
        marked = marked.union(lot) if marked else lot
    kept = [F.col("row")[c].alias(c) for c in rows.columns if c.lower() != listed_col.lower()]
    return marked.select(*kept, F.col("listed").alias(listed_col))


def _membership(cascades, count: int):
    """A function of two hash columns that looks keys up in broadcast cascades."""

    def look_up(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for h1, h2 in batches:
            signed = h1.to_numpy(zero_copy_only=False)
            keys = np.stack([signed, h2.to_numpy(zero_copy_only=False)]).astype(np.uint64)
            parts, listed = signed % count, np.zeros(len(signed), bool)
            for part in np.unique(parts):
                if levels := cascades.value.get(int(part)):
                    listed[parts == part] = in_cascade(levels, keys[:, parts == part])
            yield pa.array(listed)

    return F.arrow_udf(look_up, "boolean")


def unwanted_hosts(hosts: DataFrame, words: tuple[str, ...] = UNWANTED_HOST_WORDS) -> DataFrame:
    """The distinct ``host`` names with one of ``words`` as a part between dots and hyphens."""
    return hosts.where(F.arrays_overlap(F.split("host", "[.-]"), F.array(*map(F.lit, words)))).select("host").distinct()


def judge_urls(pages: DataFrame, listed_hosts: DataFrame, rules: tuple[Rule, ...] = PAGE_RULES, url_col: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, the longest ``rule`` that fits its address, and the ``verdict``.

    Where no rule fits, pages of the listed hosts are blocked and all others allowed. A null address, or one without
    ``://``, has an empty host and path. All rows and columns stay; columns with the names of the results are replaced.
    """
    split = pages.withColumns({"host": url_host(F.col(url_col)), "path": url_path(F.col(url_col))})
    marked = mark_listed(split, "host", listed_hosts, "__listed")
    found = marked.withColumn("__found", longest_rule(F.col("host"), F.col("path"), rules))
    verdict = F.coalesce("__found.verdict", F.when(F.col("__listed"), "block").otherwise("allow"))
    return found.withColumns({"rule": F.col("__found.rule"), "verdict": verdict}).drop("__found", "__listed")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep each stored page, by its address alone. Hosts are listed by the words in their names."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    listed = unwanted_hosts(pages.select(url_host(F.col("url")).alias("host")))
    return judge_urls(pages, listed).select("page_id", "host", "path", "rule", "verdict")
