"""Byte-pair encoding and decoding with a stored word vocabulary.

The vocabulary file is the JSON form of a BPE tokenizer that composes characters (NFC), folds
case, drops white space, splits text into letters, single digits and symbols, and marks word
ends. The merges run here: a short word is a row of parts with the merge ranks of adjacent parts
beside it. The smallest rank is found by a scan, its boundary is deleted and the two ranks next
to it are looked up again.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

VOCABULARY_FILE = "word_bpe_49k.json"
#: Words of more characters than this use a heap, as scans would take the square of their length.
SHORT_WORD = 200
#: Encoded short words kept in memory by each Python process.
REMEMBERED_WORDS = 200_000

_ROWS_AT_ONCE = 128
_NO_MERGE = 1 << 40
_SPACE = regex.compile(r"\s+")
#: Control characters that str.split takes for white space and the tokenizer does not.
_SEPARATORS = regex.compile(r"[\x1c-\x1f]")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte value: itself, or the next free one from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


class WordEncoder(dict):
    """Maps a run of non-white characters to its token ids, as the bytes of 32-bit numbers."""

    def __init__(self, vocabulary: str):
        stored = json.loads(vocabulary)
        model = stored["model"]
        self.ids = model["vocab"]
        self.stored = {part: np.int32(i).tobytes() for part, i in self.ids.items()}
        self.end = model["end_of_word_suffix"]
        self.ranks = {tuple(pair.split(" ") if isinstance(pair, str) else pair): rank for rank, pair in enumerate(model["merges"])}
        self.special = {t["content"]: np.int32(t["id"]).tobytes() for t in stored["added_tokens"]}
        self.special_parts = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.words = regex.compile(stored["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.symbols = {i: s for i, s in enumerate(byte_symbols())}
        names = {i: part for part, i in self.ids.items()} | {t["id"]: t["content"] for t in stored["added_tokens"]}
        self.names = np.full(max(names) + 1, None, dtype=object)
        self.names[list(names)] = list(names.values())

    def __missing__(self, run: str) -> bytes:
        words = self.words(run)
        if len(words) == 1:
            encoded = b"".join([self.stored[part] for part in self.merged(words[0])])
        else:
            encoded = b"".join([self[word] for word in words])
        if len(run) <= SHORT_WORD:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[run] = encoded
        return encoded

    def merged(self, word: str) -> list[str]:
        """The parts of one word after all merges."""
        parts = list(word.encode().decode("latin-1").translate(self.symbols))
        parts[-1] += self.end
        if len(parts) > SHORT_WORD:
            return self.merged_long(parts)
        rank = self.ranks.get
        ranks = [rank(pair, _NO_MERGE) for pair in zip(parts, parts[1:])]
        while ranks and (least := min(ranks)) < _NO_MERGE:
            at = ranks.index(least)
            parts[at] += parts.pop(at + 1)
            del ranks[at]
            if at:
                ranks[at - 1] = rank((parts[at - 1], parts[at]), _NO_MERGE)
            if at < len(ranks):
                ranks[at] = rank((parts[at], parts[at + 1]), _NO_MERGE)
        return parts

    def merged_long(self, parts: list[str]) -> list[str]:
        """The same merges in the same order, with the ranks in a heap and the parts in a linked row."""
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        heap = [(r, i, *pair) for i, pair in enumerate(zip(parts, parts[1:])) if (r := self.ranks.get(pair)) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, left, right = heapq.heappop(heap)
            j = after[i]
            if parts[i] != left or j >= len(parts) or parts[j] != right:
                continue
            parts[i], parts[j], after[i] = left + right, "", after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            for a in (before[i], i):
                if a >= 0 and after[a] < len(parts) and (r := self.ranks.get((parts[a], parts[after[a]]))) is not None:
                    heapq.heappush(heap, (r, a, parts[a], parts[after[a]]))
        return [p for p in parts if p]

    def encode(self, text: str) -> bytes:
        """The ids of a whole text. Special tokens count only as written, before case is folded."""
        if "<|" in text and (pieces := self.special_parts.split(text))[1:]:
            return b"".join(self.special[p] if i % 2 else self.encode(p) for i, p in enumerate(pieces))
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        runs = filter(None, _SPACE.split(text)) if _SEPARATORS.search(text) else text.split()
        return b"".join(map(self.__getitem__, runs))


    def encoded(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text; a null text has none."""
        rows = [self.encode(text or "") for text in texts.to_pylist()]
        offsets = np.cumsum([0, *(len(row) // 4 for row in rows)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(rows), dtype=np.int32)))

    def decoded(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids; no ids, or a null list, give an empty text."""
        names = self.names[ids.flatten().to_numpy()].tolist()
        ends = np.cumsum(ids.value_lengths().fill_null(0).to_numpy()).tolist()
        return pa.array([" ".join(names[a:b]) for a, b in zip([0, *ends], ends)], pa.string())


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> WordEncoder:
    return WordEncoder(vocabulary)


def _applied(work: Callable[[WordEncoder, pa.Array], pa.Array], kind: str, column: Column, vocabulary_path: str, spark: SparkSession) -> Column:
    """The result of ``work`` on a column, few rows at a time, as ids and texts take more memory in Python.

    The vocabulary file is read where the job is started and sent to the executors once.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        sent = spark.sparkContext.broadcast(file.read())

    def results(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(sent.value)
        for rows in batches:
            for i in range(0, len(rows), _ROWS_AT_ONCE):
                yield work(encoder, rows[i : i + _ROWS_AT_ONCE])

    return F.arrow_udf(results, kind)(column)


def encode(text: Column, vocabulary_path: str, spark: SparkSession) -> Column:
    """The token ids of a whole text, a list of integers. A null or empty text has none."""
    return _applied(WordEncoder.encoded, "array<int>", text, vocabulary_path, spark)


def decode(ids: Column, vocabulary_path: str, spark: SparkSession) -> Column:
    """The text of a list of token ids: the tokens as stored, word ends marked, joined by spaces.

    No ids, or a null list, give an empty text.
    """
    return _applied(WordEncoder.decoded, "string", ids, vocabulary_path, spark)


def _round_trip(encoder: WordEncoder, texts: pa.Array) -> pa.StructArray:
    ids = encoder.encoded(texts)
    return pa.StructArray.from_arrays([ids, encoder.decoded(ids)], ["ids", "text"])


def encode_and_decode(docs: DataFrame, vocabulary_path: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``token_ids``, as from ``encode``, and the ``decoded`` text that they stand for.

    Both steps run in one Python process, so that a task holds one encoder. All rows and other
    columns stay as they are; columns already called like the results are replaced.
    """
    both = _applied(_round_trip, "struct<ids:array<int>, text:string>", F.col(text_col), vocabulary_path, docs.sparkSession)
    return docs.withColumn("token_ids", both).withColumns({"decoded": F.col("token_ids.text"), "token_ids": F.col("token_ids.ids")})


def token_digests(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Per document the number of tokens and the SHA-256 of its ids and of the decoded text."""
    joined = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return encode_and_decode(docs.select("doc_id", "text"), vocabulary_path).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(joined, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of all documents, with the vocabulary in the folder $TOKENIZER_DIR."""
    return token_digests(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
