"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

A document's fingerprint holds, for each of 64 bits, the majority over the hashes of its word
shingles. Two documents are linked when their fingerprints differ in at most two bits.

Candidates come from the perfect binary Golay code of 23 bits. A fingerprint is cut into three
segments. Two differing bits leave one segment equal and the segment after it (in a circle)
with at most one error, for some choice of the equal one. So each segment, joined with the
indices of the codewords within four bits of the next segment, gives the keys: two values that
differ in one bit always share such a codeword. A value has one or six of them.
"""

from __future__ import annotations

from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import utf8_texts
from quarry.operators.components import connected_components
from quarry.session import shared_root
from quarry.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
#: Fingerprints sharing a key are compared pair by pair up to this number.
PAIRED_AT_MOST = 32

_HASH_SEED = 42
_BLOCK = 1 << 16
#: First bit and width of the three segments.
_SEGMENTS = ((0, 21), (21, 21), (42, 22))
#: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 generates the Golay code.
_GENERATOR = 0b101011100011


def _bit_counts(shingles) -> tuple[np.ndarray, int]:
    """How many of the shingles' hashes have each bit set, highest bit first, and their number."""
    counts, total = np.zeros(64, dtype=np.int64), 0
    while block := [xxhash.xxh64_intdigest(s, _HASH_SEED) for s in islice(shingles, _BLOCK)]:
        bits = np.unpackbits(np.array(block, dtype=">u8").view(np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(axis=0, dtype=np.int64)
        total += len(block)
    return counts, total


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The 64-bit fingerprint of a text as a signed long.

    A-Z are lower-cased. A text with fewer words than a shingle is one shingle; a text without
    words, or a null one, has fingerprint zero.
    """

    def fingerprints(texts: pa.Array) -> pa.Array:
        out = np.zeros(len(texts), dtype=">u8")
        for row, raw in enumerate(utf8_texts(texts)):
            words = raw.lower().split()
            if not words:
                continue
            runs = [words[i:] for i in range(shingle_words)] if len(words) >= shingle_words else [[w] for w in words]
            counts, total = _bit_counts(map(b" ".join, zip(*runs)))
            out[row] = int.from_bytes(np.packbits(2 * counts > total).tobytes(), "big")
        return pa.array(out.astype(np.uint64).view(np.int64))

    return F.arrow_udf(fingerprints, "long")(text)


def _remainder(value: int) -> int:
    """The 11-bit remainder of a 23-bit value divided by the code's generator."""
    for shift in range(11, -1, -1):
        if value >> (shift + 11) & 1:
            value ^= _GENERATOR << shift
    return value


def _error_patterns() -> np.ndarray:
    """For each remainder, the errors of up to four bits that explain it, as 6 columns.

    The code is perfect: one pattern of at most three bits explains each remainder. Where it has
    three bits, five patterns of four bits do as well; elsewhere the first is repeated.
    """
    single = [_remainder(1 << i) for i in range(23)]
    found: list[list[int]] = [[] for _ in range(2048)]
    for size in range(5):
        for bits in combinations(range(23), size):
            rest = pattern = 0
            for i in bits:
                rest ^= single[i]
                pattern |= 1 << i
            found[rest].append(pattern)
    return np.array([(patterns * 6)[:6] for patterns in found], dtype=np.int64)


def _golay_keys(fingerprint: Column) -> Column:
    """The keys of a fingerprint: an equal segment with a codeword index near the next segment."""
    patterns = _error_patterns()
    low = np.array([_remainder(v) for v in range(1 << 12)], dtype=np.int64)
    high = np.array([_remainder(v << 12) for v in range(1 << 11)], dtype=np.int64)

    def keys(fingerprints: pa.Array) -> pa.Array:
        values = fingerprints.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
        parts = [(values >> np.uint64(at)).astype(np.int64) & ((1 << width) - 1) for at, width in _SEGMENTS]
        columns = []
        for i, same in enumerate(parts):
            near = parts[(i + 1) % 3]
            rest = low[near & 0xFFF] ^ high[near >> 12]
            codewords = (near[:, None] ^ patterns[rest]) >> 11
            columns.append((i << 40) | (same[:, None] << 12) | codewords)
        table = np.sort(np.concatenate(columns, axis=1), axis=1) if len(values) else np.zeros((0, 18), dtype=np.int64)
        fresh = np.ones(table.shape, dtype=bool)
        fresh[:, 1:] = table[:, 1:] != table[:, :-1]
        offsets = np.concatenate([[0], np.cumsum(fresh.sum(axis=1))]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(table[fresh]))

    return F.arrow_udf(keys, "array<long>")(fingerprint)


def _close_pairs(groups: DataFrame, max_bits: int) -> DataFrame:
    """Links between the members of each group whose fingerprints differ in ``max_bits`` bits at most."""
    near = F.expr(
        "flatten(transform(members, (x, i) -> transform(filter(slice(members, i + 2, size(members)), "
        f"y -> bit_count(x.fingerprint ^ y.fingerprint) <= {max_bits}), y -> struct(x.root as a, y.root as b))))"
    )
    return groups.select(F.explode(near).alias("link")).select("link.*")


def fingerprint_links(classes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints differing in ``max_bits`` bits at most.

    ``classes`` holds distinct ``fingerprint`` values, each with the number ``root`` that stands
    for it. Fingerprints that share a key are compared. Where more than PAIRED_AT_MOST share one,
    pairs would grow with the square of their number. These are grouped by the values one bit
    away instead: two fingerprints differ in two bits at most exactly if they have such a
    neighbour, or one of them, in common, and at most 65 fingerprints have one in common.
    """
    keyed = classes.select("root", "fingerprint", F.explode(_golay_keys(F.col("fingerprint"))).alias("key")).checkpoint()
    shared = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").checkpoint()
    together = keyed.join(shared, "key")
    member = F.struct("fingerprint", "root").alias("member")
    few = together.where(F.col("n") <= PAIRED_AT_MOST).groupBy("key").agg(F.collect_list(member).alias("members"))
    crowded = together.where(F.col("n") > PAIRED_AT_MOST).select("fingerprint", "root").distinct()
    flips = F.expr("concat(array(fingerprint), transform(sequence(0, 63), i -> fingerprint ^ shiftleft(1L, i)))")
    around = crowded.select(member, F.explode(flips).alias("centre")).groupBy("centre").agg(F.collect_list("member").alias("members")).where("size(members) > 1")
    if max_bits == 2:
        least = F.array_min("members.root")
        star = around.select(least.alias("a"), F.explode("members.root").alias("b")).where("a <> b")
    else:
        star = _close_pairs(around, max_bits)
    return _close_pairs(few, max_bits).union(star)


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """One row per row of ``docs``: the id, ``fingerprint`` (long) and ``component_id``.

    ``component_id`` is the smallest id that can be reached over links, the row's own included.
    Texts without words, null ones among them, share fingerprint zero and are linked like any
    other. Repeated rows stay. A row with a null id takes the component of its fingerprint,
    which is null only if no id belongs to it. An empty table gives no rows. Other columns of
    ``docs`` are not read. ``max_bits`` may be 0, 1 or 2, the errors that the keys allow for.
    """
    if max_bits not in (0, 1, 2):
        raise ValueError("max_bits must be 0, 1 or 2")
    shared_root(docs.sparkSession)
    marked = docs.select(F.col(id_col).alias("id"), simhash(F.col(text_col), shingle_words).alias("fingerprint")).checkpoint()
    classes = marked.groupBy("fingerprint").agg(F.min("id").alias("root"))
    known = classes.where("root is not null").checkpoint()
    found = connected_components(fingerprint_links(known, max_bits))
    reached = known.join(found, known.root == found.node, "left").select("fingerprint", F.coalesce("component", "root").alias("component_id")).checkpoint()
    return marked.join(reached, "fingerprint", "left").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint in hexadecimal and the smallest document it is a near copy of."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
