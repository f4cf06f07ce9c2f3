"""Text quality by the votes of labelled neighbours in a latent-semantic space.

A text's terms are its pairs of neighbouring bytes and the repetitions of a word right after
itself. A truncated singular value decomposition of labelled texts gives the space. Each document
is compared with all labelled vectors by exact cosines, in blocks, and its nearest neighbours vote
with the weight of their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import utf8_texts
from quarry.sources.tables import read_table, stored

#: Labelled texts that vote, at most: half of them for each label, chosen by a hash of the id.
MAX_LABELLED = 4000
DIMENSIONS = 48
NEIGHBOURS = 15
#: A score from here on predicts good quality.
GOOD_FROM = 0.7

_PAIRS = 4096
_REPEATS = _PAIRS
_BLOCK = 256


def _terms(raw: bytes) -> np.ndarray:
    """The text's term weights, damped by a logarithm and of unit length; all zero for an empty text."""
    codes = np.frombuffer(raw, dtype=np.uint8).astype(np.uint32)
    pairs = ((codes[:-1] << 8 | codes[1:]) * np.uint32(0x9E3779B1)) >> np.uint32(20)
    counts = np.bincount(pairs, minlength=_PAIRS + 1).astype(np.float32)
    words = raw.split()
    counts[_REPEATS] = sum(map(eq, words, words[1:]))
    weights = np.log1p(counts)
    return weights / (np.linalg.norm(weights) or 1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def latent_space(terms: np.ndarray, dimensions: int = DIMENSIONS) -> np.ndarray:
    """The leading right singular vectors of the term matrix, by random projection and power steps."""
    basis = np.random.default_rng(0).standard_normal((terms.shape[1], dimensions + 16)).astype(np.float32)
    for _ in range(4):
        basis = np.linalg.qr(terms.T @ (terms @ basis))[0]
    _, _, rotation = np.linalg.svd(terms @ basis, full_matrices=False)
    return (basis @ rotation.T)[:, :dimensions]


def term_weights(text: Column) -> Column:
    """The term weights of a text as a list of numbers."""

    def weights(texts: pa.Array) -> pa.Array:
        return pa.array([_terms(raw) for raw in utf8_texts(texts)], pa.list_(pa.float32()))

    return F.arrow_udf(weights, "array<float>")(text)


def _voting_texts(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, max_labelled: int) -> DataFrame:
    """The ``text`` and ``label`` of the rows that vote. Ids are chosen before any text is read, so only the chosen texts move."""
    ids = labels.where("label is not null").groupBy("id").agg(F.min("label").alias("label"))
    present = ids.join(docs.select(F.col(id_col).alias("id")), "id", "left_semi")
    good, bad = (present.where(F.col("label") == v).orderBy(F.xxhash64("id"), "id").limit(max_labelled // 2) for v in (1, 0))
    chosen = stored(good.union(bad), "voters")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
    return texts.groupBy("id", "label").agg(F.min("text").alias("text")).orderBy("id")


def neighbour_votes(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", score_col: str = "score", max_labelled: int = MAX_LABELLED
) -> DataFrame:
    """``docs`` with a quality score from 0 to 1 in ``score_col``, which replaces a column of that name.

    ``labels`` has the columns ``id`` and ``label`` (0 or 1). Up to ``max_labelled`` ids vote, each
    once; null labels don't, and of several labels or texts of an id the smallest counts. Texts without any
    term, null ones included, have no neighbours and score 0, and so do all texts when nothing is labelled. All rows stay.
    """
    table = _voting_texts(docs, labels, id_col, text_col, max_labelled).select(term_weights(F.col("text")), "label").toArrow()
    terms = np.stack(table[0].to_numpy()) if len(table) else np.zeros((1, _PAIRS + 1), np.float32)
    votes = table[1].to_numpy().astype(np.float32) if len(table) else np.zeros(1, np.float32)
    space = latent_space(terms, min(DIMENSIONS, len(terms)))
    model = docs.sparkSession.sparkContext.broadcast((space, _unit(terms @ space), votes))

    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        space, voters, votes = model.value
        nearest = min(NEIGHBOURS, len(votes))
        for texts in batches:
            raws, out = utf8_texts(texts), []
            for i in range(0, len(raws), _BLOCK):
                cosines = _unit(np.stack([_terms(raw) for raw in raws[i : i + _BLOCK]]) @ space) @ voters.T
                best = np.argpartition(cosines, -nearest, axis=1)[:, -nearest:]
                weights = np.maximum(np.take_along_axis(cosines, best, axis=1), 0)
                out.append((weights * votes[best]).sum(axis=1) / np.maximum(weights.sum(axis=1), 1e-12))
            yield pa.array(np.clip(np.concatenate(out) if out else [], 0, 1), pa.float64())

    return docs.withColumn(score_col, F.arrow_udf(scores, "double")(F.col(text_col)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document; a fourth of the ids is held out from the labelled texts."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = read_table(spark, folder, "labels").where(~held_out).select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    scored = neighbour_votes(docs, labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
