"""Phrases of two to four words that stand together more often than their parts do alone.

Texts are parsed into chunks that end where the last three words hash to a given remainder and
overlap by those words, so equal passages give equal chunks wherever they stand. Each distinct
chunk is kept once with its frequency, and phrases are counted inside distinct chunks only. A phrase
belongs to the chunk in which it starts before the overlap, and so counts once.

Longer phrases are only counted where the shorter ones in them are frequent. A bitmap of fixed size
tells that; it may let a rare phrase through, which its exact count then removes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.words import utf8_texts
from quarry.sources.tables import read_table, stored

MAX_WORDS = 4
MIN_COUNT = 30
#: A phrase goes if a longer one has at least this share of its occurrences, in percent.
COVERED_PERCENT = 80
PHRASES_PER_LANG = 2000
#: Bits of the map of frequent phrases: 16 MB, whatever the input.
MAP_BITS = 1 << 27

_OVERLAP = MAX_WORDS - 1
#: One in so many places ends a chunk.
_CHUNK_WORDS = 32
_BREAK = b"\n"
#: Marks and line ends that end a phrase become line feeds, a tab becomes a space.
_SEPARATORS = bytes.maketrans(b".,;:!?\x0b\x0c\r\t", b"\n\n\n\n\n\n\n\n\n ")


def parse(raw: bytes) -> tuple[list[bytes], list[int]]:
    """The text's chunks, and how many words of each may start a phrase. A word that is a line feed ends phrases."""
    words = raw.lower().translate(_SEPARATORS).replace(_BREAK, b" \n ").split(b" ")
    words = [w for w in words if w]
    codes = np.fromiter(map(crc32, words), np.uint32, len(words))
    mixed = (codes[:-2] * np.uint32(0x85EBCA6B) ^ codes[1:-1]) * np.uint32(0xC2B2AE35) ^ codes[2:]
    ends = (np.flatnonzero(mixed * np.uint32(0x9E3779B1) >> np.uint32(16) & np.uint32(_CHUNK_WORDS - 1) == 0) + _OVERLAP).tolist()
    ends = [e for e in ends if _OVERLAP < e < len(words)]
    starts = [0, *(e - _OVERLAP for e in ends)]
    chunks = [b" ".join(words[a:b]) for a, b in zip(starts, [*ends, len(words)])] if words else []
    return chunks, [b - a for a, b in zip(starts, [*starts[1:], len(words)])][: len(chunks)]


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 256):
            texts = batch.slice(at, 256)
            langs, chunks, starts = [], [], []
            for lang, raw in zip(texts["lang"].to_pylist(), utf8_texts(texts["text"])):
                found = parse(raw)
                langs += [lang] * len(found[0])
                chunks += found[0]
                starts += found[1]
            columns = [pa.array(langs, pa.string()), pa.array(chunks, pa.binary()).cast(pa.string()), pa.array(starts, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "chunk", "starts"])


def chunk_dictionary(texts: DataFrame) -> DataFrame:
    """The distinct chunks of ``lang`` and ``text``, with ``starts`` and the frequency ``times``."""
    chunks = texts.mapInArrow(_parsed, "lang string, chunk string, starts int")
    return chunks.groupBy("lang", "chunk", "starts").agg(F.count("*").alias("times"))


def _place(phrase: Column) -> Column:
    return F.pmod(F.xxhash64(phrase), F.lit(MAP_BITS)) + 1


def _frequent_map(phrases: DataFrame) -> np.ndarray:
    """A bitmap of the phrases' hashes. What comes to the driver is never more than MAP_BITS bits."""
    place = _place(F.col("phrase"))
    parts = phrases.groupBy(F.bitmap_bucket_number(place).alias("n")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    table = np.zeros(MAP_BITS // 8, np.uint8)
    for n, bits in parts.toLocalIterator():
        table[(n - 1) * len(bits) : n * len(bits)] = np.frombuffer(bits, np.uint8)
    return table


def _known(phrases: pa.Array, table: np.ndarray) -> np.ndarray:
    """Which phrases the bitmap holds."""
    found = phrases.dictionary_encode()
    raws = found.dictionary.cast(pa.binary()).to_pylist()
    places = np.fromiter((xxhash.xxh64_intdigest(raw, 42) % MAP_BITS for raw in raws), np.int64, len(raws))
    return (table[places >> 3] >> (places & 7).astype(np.uint8) & 1).astype(bool)[found.indices.to_numpy()]


def _joined(words: pa.Array, at: np.ndarray, length: int) -> pa.Array:
    return pc.binary_join_element_wise(*(words.take(pa.array(at + i)) for i in range(length)), " ")


def _phrase_counter(lengths: range, part: int, known) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts phrases of the given lengths whose runs of ``part`` words are all in the broadcast bitmap ``known``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = pc.split_pattern(batch["chunk"].cast(pa.string()), " ")
            words, sizes = lists.flatten(), pc.list_value_length(lists).to_numpy()
            row = np.repeat(np.arange(len(sizes)), sizes)
            place = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            may_start = place < batch["starts"].to_numpy()[row]
            follows = pc.not_equal(words, "\n").to_numpy(zero_copy_only=False)
            for i in range(1, part):
                follows = follows & np.append(follows[1:], False) & (place + i < sizes[row])
            if known:
                at = np.flatnonzero(follows)
                follows[at] = _known(_joined(words, at, part), known.value)
            for length in lengths:
                whole = follows.copy()
                for i in range(1, length - part + 1):
                    whole &= np.append(follows[i:], np.zeros(i, bool)) & (place + part - 1 + i < sizes[row])
                at = np.flatnonzero(whole & may_start)
                columns = {"lang": batch["lang"].take(row[at]), "phrase": _joined(words, at, length), "uses": batch["times"].take(row[at])}
                counts = pa.table(columns).group_by(["lang", "phrase"]).aggregate([("uses", "sum")]).rename_columns(["lang", "phrase", "uses"])
                yield from counts.append_column("words", pa.array(np.full(len(counts), length, np.int32))).to_batches()

    return count


def _phrase_counts(chunks: DataFrame, lengths: range, part: int = 1, known=None) -> DataFrame:
    found = chunks.mapInArrow(_phrase_counter(lengths, part, known), "lang string, phrase string, uses long, words int")
    return found.groupBy("lang", "phrase", "words").agg(F.sum("uses").alias("uses"))


def phrase_counts(texts: DataFrame, min_count: int = MIN_COUNT) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to MAX_WORDS words with ``min_count`` uses or more in their ``lang``, and each lang's total of words."""
    context = texts.sparkSession.sparkContext
    chunks = stored(chunk_dictionary(texts), "phrase-chunks")
    words = stored(_phrase_counts(chunks, range(1, 2)), "phrase-words")
    frequent = [words.where(F.col("uses") >= min_count)]
    for part, lengths in ((1, range(2, 3)), (2, range(3, MAX_WORDS + 1))):
        known = context.broadcast(_frequent_map(frequent[-1]))
        longer = _phrase_counts(chunks, lengths, part, known)
        frequent.append(stored(longer.where(F.col("uses") >= min_count), "phrase-counts"))
    return frequent[0].union(frequent[1]).union(frequent[2]), words.groupBy("lang").agg(F.sum("uses").alias("n"))


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = MIN_COUNT, top: int = PHRASES_PER_LANG) -> DataFrame:
    """Each language's ``top`` phrases, with their counts and scores.

    ``a`` counts a phrase, ``l`` and ``r`` its two parts at the cut with the lowest ``score``
    2000000 * a / (l + r), and ``n`` all words of the language. A phrase goes if a longer one holds
    most of its occurrences. Letters A to Z count in lower case; phrases end at punctuation and line ends. Null texts are
    empty, a null language is ``und``, repeated rows count each time, and an empty table gives no rows.
    """
    texts = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    counts, totals = phrase_counts(texts, min_count)
    phrases = counts.where("words > 1").select("lang", "phrase", "words", F.col("uses").alias("a"), F.split("phrase", " ").alias("w"))

    run = lambda start, length: F.array_join(F.slice("w", start, length), " ")
    cuts = phrases.select("lang", "phrase", "words", "a", "w", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    parts = cuts.select("lang", "phrase", "a", "k", run(F.lit(1), F.col("k")).alias("left"), run(F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
    uses = {side: counts.select("lang", F.col("phrase").alias(side), F.col("uses").alias(name)) for side, name in (("left", "l"), ("right", "r"))}
    scored = parts.join(uses["left"], ["lang", "left"]).join(uses["right"], ["lang", "right"]).withColumn("score", F.expr("2000000 * cast(a as decimal(20, 0)) div (l + r)"))
    best = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = phrases.where("words > 2").select(
        "lang", F.col("a").alias("longer"), F.explode(F.expr("flatten(transform(sequence(2, words - 1), n -> transform(sequence(1, words - n + 1), i -> array_join(slice(w, i, n), ' '))))")).alias("phrase")
    )
    cover = inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    open_ones = best.join(cover, ["lang", "phrase"], "left").where(F.expr(f"longer is null or 100 * cast(longer as decimal(20, 0)) < {COVERED_PERCENT} * cast(a as decimal(20, 0))"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    ranked = open_ones.withColumn("rank", rank).where(F.col("rank") <= top).join(totals, "lang")
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language in the stored documents."""
    return collocations(read_table(spark, folder, "documents"))
