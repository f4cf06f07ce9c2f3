"""Benchmark passages in documents, found by an Aho-Corasick automaton.

Benchmark questions and answers are normalised to lower-case words and cut into windows of 13
words. Every window holds one whole block of 7 words, counted from the start of its item, so the
automaton needs the blocks only: about one state for each word and letter of its number. Where a document
has a block, the words beside it are compared with those around the block in the benchmark. Texts are
scanned once, and matches are mapped back to positions in the original text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from uuid import uuid4

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import utf8_texts
from quarry.sources.tables import read_table

WINDOW_WORDS = 13
#: A document is contaminated if at least one word in so many lies in a benchmark window.
WORDS_PER_HIT = 20
#: A part of the benchmark, with one automaton, is full from so many words on. Larger benchmarks take several.
PART_WORDS = 1_000_000
#: Bytes of text that are held to be scanned for one part after the other.
_HELD_BYTES = 1 << 26
#: A word's number has so many digits to this base, each one a letter for the automaton.
_DIGITS, _BASE = 3, 128
_UNKNOWN = " " * _DIGITS

#: ASCII characters other than digits and letters separate words.
_SPACED = bytes(b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256))
_WORD = regex.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")

_RESULT = "struct<n_words:bigint, n_hit:bigint, items:array<string>, spans:array<struct<start:int, end:int>>>"


def _words(raw: bytes) -> list[bytes]:
    return raw.translate(_SPACED).lower().split()


def _letters(number: int) -> str:
    """A word's number as letters. The last digit has letters of its own, so that words only match as a whole."""
    return "".join(chr(0x100 + number // _BASE**i % _BASE + (0 if i else _BASE)) for i in reversed(range(_DIGITS)))


class _Windows:
    """All windows of a part of the benchmark: an automaton of blocks, each with the words around it and the items that hold them."""

    def __init__(self, items: list[tuple[str, bytes]], window_words: int):
        self.window, self.block = window_words, (window_words + 1) // 2
        self.letters: dict[bytes, str] = {}
        places: dict[str, dict[tuple[str, str] | None, set[str]]] = {}
        around = (window_words - self.block) * _DIGITS
        for item, raw in items:
            text = "".join([self.letters.get(w) or self.letters.setdefault(w, _letters(len(self.letters))) for w in _words(raw)])
            if 0 < len(text) < window_words * _DIGITS:
                places.setdefault(text, {}).setdefault(None, set()).add(item)
                continue
            for at in range(0, len(text) - self.block * _DIGITS + 1, self.block * _DIGITS):
                end = at + self.block * _DIGITS
                beside = (text[max(0, at - around) : at], text[end : end + around])
                places.setdefault(text[at:end], {}).setdefault(beside, set()).add(item)
        self.automaton = ahocorasick.Automaton()
        for block, found in places.items():
            self.automaton.add_word(block, (len(block), found))
        self.automaton.make_automaton()

    def hits(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """The stretches of words that windows cover, and the items that hold these windows."""
        hit: list[tuple[int, int]] = []
        items: set[str] = set()
        if not len(self.automaton):
            return hit, items
        text = "".join([self.letters.get(word, _UNKNOWN) for word in words])
        for last, (size, found) in self.automaton.iter(text):
            end = last + 1
            start = end - size
            for beside, holders in found.items():
                first, stop = start, end
                if beside:
                    before, after = beside
                    while first > 0 and before and text[first - _DIGITS : first] == before[-_DIGITS:]:
                        first, before = first - _DIGITS, before[:-_DIGITS]
                    while after and text.startswith(after[:_DIGITS], stop):
                        stop, after = stop + _DIGITS, after[_DIGITS:]
                    if stop - first < self.window * _DIGITS:
                        continue
                hit.append((first // _DIGITS, stop // _DIGITS))
                items |= holders
        return hit, items


_built: dict[str, _Windows] = {}


def _windows(name: str, items: list[tuple[str, bytes]], window_words: int) -> _Windows:
    """The windows of a part, built once in each Python process; the last one is kept for the process's next tasks."""
    if name not in _built:
        _built.clear()
        _built[name] = _Windows(items, window_words)
    return _built[name]


def _parts(items: Iterable[tuple[str, bytes]], window_words: int) -> Iterator[list[tuple[str, bytes]]]:
    """The items in parts of bounded size; a long item is cut so that each of its windows is whole in one part."""
    part: list[tuple[str, bytes]] = []
    size = 0
    for item, raw in items:
        words = _words(raw)
        for i in range(0, max(1, len(words) - window_words + 1), PART_WORDS):
            piece = words[i : i + PART_WORDS + window_words - 1]
            part.append((item, b" ".join(piece)))
            size += len(piece)
            if size >= PART_WORDS:
                yield part
                part, size = [], 0
    if part:
        yield part


def _add(hit: list[list[int]], first: int, last: int) -> None:
    """Add a stretch of words that ends after all others, joined with those it meets."""
    while hit and hit[-1][1] >= first:
        first = min(first, hit.pop()[0])
    hit.append([first, last])


def _result(raw: bytes, words: list[bytes], found: list[tuple[list[tuple[int, int]], set[str]]]) -> dict:
    """What a text shares with the benchmark, from the hits of each part."""
    hit: list[list[int]] = []
    for first, last in sorted((h for hits, _ in found for h in hits), key=lambda h: h[1]):
        _add(hit, first, last)
    spans = []
    if hit:
        places = [m.span() for m in _WORD.finditer(raw.decode())]
        spans = [{"start": places[a][0], "end": places[b - 1][1]} for a, b in hit]
    items = set().union(*(items for _, items in found))
    return {"n_words": len(words), "n_hit": sum(b - a for a, b in hit), "items": sorted(items - {None}), "spans": spans}


def _held(batches: Iterator[pa.Array]) -> Iterator[list[bytes]]:
    """The texts of several batches together, up to about _HELD_BYTES."""
    texts: list[bytes] = []
    size = 0
    for batch in batches:
        texts += utf8_texts(batch)
        size += batch.nbytes
        if size >= _HELD_BYTES:
            yield texts
            texts, size = [], 0
    if texts:
        yield texts


def benchmark_hits(text: Column, benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text", window_words: int = WINDOW_WORDS) -> Column:
    """A structure with what a text shares with the benchmark.

    ``n_words`` counts its words, ``n_hit`` those inside a window of the benchmark; ``items`` lists
    the ids of the items with such windows, sorted as strings; ``spans`` gives the hit stretches as
    code point offsets into the text. An item shorter than a window is one window, and one without
    words has none. Null texts have no words; items with a null id count for hits, not for ``items``.
    """
    rows = benchmark.select(F.col(id_col).cast("string"), F.col(text_col).cast("binary")).toLocalIterator(prefetchPartitions=True)
    context = benchmark.sparkSession.sparkContext
    parts = [(uuid4().hex, context.broadcast(part)) for part in _parts(((item, bytes(raw or b"")) for item, raw in rows), window_words)]

    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct(
            {"n_words": pa.int64(), "n_hit": pa.int64(), "items": pa.list_(pa.string()), "spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))}
        )
        for texts in map(utf8_texts, batches) if len(parts) < 2 else _held(batches):
            found: list[list[tuple[list[tuple[int, int]], set[str]]]] = [[] for _ in texts]
            for name, part in parts:
                windows = _windows(name, part.value, window_words)
                for raw, hits in zip(texts, found):
                    hits.append(windows.hits(_words(raw)))
            yield pa.array([_result(raw, _words(raw), hits) for raw, hits in zip(texts, found)], kind)

    return F.arrow_udf(scan, _RESULT)(text)


def contaminated(hits: Column) -> Column:
    """Whether the hit words are at least one in WORDS_PER_HIT of the text's."""
    return (hits.n_hit > 0) & (hits.n_hit * WORDS_PER_HIT >= hits.n_words)


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """What each document shares with the benchmark, and whether that makes it contaminated."""
    hits = benchmark_hits(F.col("text"), read_table(spark, folder, "benchmark"))
    found = read_table(spark, folder, "documents").select("doc_id", hits.alias("hits"))
    return found.select(
        "doc_id",
        "hits.n_words",
        "hits.n_hit",
        F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"),
        contaminated(F.col("hits")).alias("contaminated"),
        "hits.spans",
    )
