"""Log probabilities of texts under a hashed maximum-entropy language model.

Words are the leaves of a tree of classes. A node has slots of its own for the most frequent words
that reach it, and passes all others on to classes by their hashes. The probability of a word is the
product of softmaxes on its way: which class, then which class or word inside that class, and so on.
Each of them weighs hashed features of the context: the word before, the word before that one (a
skip), and both together. Words too rare for a slot share a leaf, in proportion to their counts.

The depth of the tree and the number of weights follow the vocabulary of the training texts. The
weights are trained by distributed gradient steps: every partition improves the shared weights on
its own texts, and the results are averaged by the number of words they saw.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import repeat
from math import ceil, log, log10

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import utf8_texts
from quarry.sources.tables import read_table, stored

#: Slots of a node: the first half for single words, the others for classes.
SLOTS = 32
CLASSES = SLOTS // 2
CLASS_BITS = CLASSES.bit_length() - 1
#: The tree gets deeper until about so many distinct words share a leaf, or it has this many levels.
WORDS_PER_LEAF = 64
MAX_LEVELS = 5
#: One row of weights for so many distinct words, up to a number that keeps the weights at 16 MB.
WORDS_PER_ROW = 4
MAX_ROWS = 1 << 17
#: Words that make up at least one in so many are frequent, so there are never more than that. Their
#: counts are sent to the executors. The counts of all others are joined.
WORDS_PER_FREQUENT = 1_000_000
PASSES = 1
LEARNING_RATE = 0.15

#: Stands for the end of a text among its words.
END = b""
_BLOCK = 2048
#: Bits for the number of a step within a block, which has up to MAX_LEVELS for each word. Rows take the rest of 32 bits.
_STEP_BITS = 14
_STEPS_AT_ONCE = 2048
#: Steps are found for so many words at once, a multiple of the block.
_WORDS_AT_ONCE = 32 * _BLOCK
_TEXTS_AT_ONCE = 128
_ROWS_SENT = 512
_UNUSED = -60.0


def _hashes(words: list[bytes]) -> np.ndarray:
    """The same hashes as Spark's ``xxhash64``, unsigned."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words, repeat(42)), dtype=np.uint64, count=len(words))


def _aligned(table: np.ndarray) -> np.ndarray:
    """A copy whose rows fill whole cache lines, as rows in random order are read twice as fast then."""
    room = np.empty(table.size + SLOTS, dtype=np.float32)
    first = -room.ctypes.data % (4 * SLOTS) // 4
    copy = room[first : first + table.size].reshape(table.shape)
    copy[:] = table
    return copy


def _first_node(level: int) -> int:
    return (CLASSES**level - 1) // (CLASSES - 1)


@dataclass
class WordTree:
    """Where each word stands. The frequent words are known by their hashes, in ascending order."""

    levels: int
    hashes: np.ndarray
    #: Level and slot of each frequent word, and behind them those of all others; a word without a slot of its own
    #: has the last level and slot -1.
    word_levels: np.ndarray
    word_slots: np.ndarray
    #: Counts plus one of all words below each slot of each node, and one unknown word for each leaf.
    sizes: np.ndarray

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The position of each frequent word, and -1 for others."""
        if not len(self.hashes):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, at, -1)

    def steps(self, hashes: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All steps from the root to the words: position of the word, node, and slot taken there."""
        path = (hashes & np.uint64(CLASSES**self.levels - 1)).astype(np.int64)
        last, own = self.word_levels.take(found), self.word_slots.take(found)
        steps = []
        on = np.arange(len(hashes))
        for level in range(self.levels):
            nodes = (path & (CLASSES**level - 1)) + _first_node(level)
            slots = (path >> CLASS_BITS * level & (CLASSES - 1)) + CLASSES
            ends = np.flatnonzero((last == level) & (own >= 0))
            slots[ends] = own.take(ends)
            steps.append((on, nodes, slots))
            further = np.flatnonzero(last > level)
            on, path, last, own = (x.take(further) for x in (on, path, last, own))
        return tuple(map(np.concatenate, zip(*steps)))

    def start(self) -> np.ndarray:
        """Logarithms of the slots' shares, from which training begins: the model of single words."""
        with np.errstate(divide="ignore"):
            return _aligned(np.maximum(np.log(self.sizes / self.sizes.sum(axis=1, keepdims=True)), _UNUSED))


def word_tree(counts: DataFrame, distinct: int, hashes: np.ndarray, numbers: np.ndarray) -> WordTree:
    """The tree for a table of word counts; ``hashes`` and ``numbers`` are those of its frequent words."""
    levels = min(MAX_LEVELS, max(1, ceil(log(max(1, distinct / WORDS_PER_LEAF), CLASSES))))
    leaf = F.xxhash64("word").bitwiseAND(F.lit(CLASSES**levels - 1).cast("long"))
    below = counts.groupBy(leaf.alias("leaf")).agg(F.sum(F.col("n") + 1).alias("size")).toArrow()
    leaves = np.ones(CLASSES**levels)
    leaves[below["leaf"].to_numpy()] += below["size"].to_numpy()
    sizes = np.zeros((_first_node(levels), SLOTS))
    word_levels, word_slots = np.full(len(hashes), levels - 1), np.full(len(hashes), -1)
    taken = [0] * len(sizes)
    order = np.lexsort((hashes, -numbers))
    for i, value in zip(order.tolist(), hashes[order].tolist()):
        for level in range(levels):
            node = _first_node(level) + value % CLASSES**level
            if taken[node] < CLASSES:
                word_levels[i], word_slots[i] = level, taken[node]
                sizes[node, taken[node]] = numbers[i] + 1
                leaves[value % len(leaves)] -= numbers[i] + 1
                taken[node] += 1
                break
    for level in reversed(range(levels)):
        nodes = slice(_first_node(level), _first_node(level + 1))
        sizes[nodes, CLASSES:] = leaves.reshape(CLASSES, -1).T
        leaves = sizes[nodes].sum(axis=1)
    order = np.argsort(hashes)
    return WordTree(levels, hashes[order], np.append(word_levels[order], levels - 1), np.append(word_slots[order], -1), sizes)


def _slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Few texts at a time, as their words take more memory than the texts."""
    return (texts[i : i + _TEXTS_AT_ONCE] for i in range(0, len(texts), _TEXTS_AT_ONCE))


def _tokens(texts: pa.Array) -> tuple[list[bytes], np.ndarray]:
    """The words of all texts, each text with its end, and where each text begins."""
    words: list[bytes] = []
    starts = []
    for raw in utf8_texts(texts):
        starts.append(len(words))
        words += raw.lower().split()
        words.append(END)
    return words, np.array(starts, dtype=np.int64)


def _contexts(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Three features of each word, from the words before it in the same text."""
    end = _hashes([END])[0]
    before, skipped = np.roll(hashes, 1), np.roll(hashes, 2)
    before[starts] = skipped[starts] = end
    seconds = starts[np.diff(np.append(starts, len(hashes))) > 1] + 1
    skipped[seconds] = end
    both = before * np.uint64(0x9E3779B97F4A7C15) ^ skipped
    return np.stack([before, skipped ^ np.uint64(0xA5A5A5A5A5A5A5A5), both])


def _rows(contexts: np.ndarray, nodes: np.ndarray, number: int) -> np.ndarray:
    """The rows of weights that the features of each step have at its node."""
    mixed = (contexts ^ nodes.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed >> np.uint64(32)).astype(np.int64) & (number - 1)


def _blocks(tree: WordTree, hashes: np.ndarray, found: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The steps to a block of words at a time."""
    for i in range(0, len(hashes), _WORDS_AT_ONCE):
        at, nodes, slots = tree.steps(hashes[i : i + _WORDS_AT_ONCE], found[i : i + _WORDS_AT_ONCE])
        numbers = (at // _BLOCK).astype(np.uint8)
        order = np.argsort(numbers, kind="stable")
        at, nodes, slots = at.take(order) + i, nodes.take(order), slots.take(order)
        ends = np.cumsum(np.bincount(numbers)).tolist()
        for block in map(slice, [0, *ends], ends):
            yield at[block], nodes[block], slots[block]


def _slot_weights(start: np.ndarray, nodes: np.ndarray, weighed: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """What every slot weighs at each step, and the sums by which to divide for probabilities.

    ``weighed`` has the weights of each kind of feature at all steps.
    """
    slots = start.take(nodes, axis=0)
    for own in weighed:
        slots += own
    if slots.size and slots.max() > 80:
        np.minimum(slots, 80, out=slots)
    np.exp(slots, out=slots)
    return slots, slots @ np.ones((SLOTS, 1), dtype=np.float32)


def _improve(weights: np.ndarray, squares: np.ndarray, start: np.ndarray, rows: np.ndarray, nodes: np.ndarray, slots: np.ndarray) -> None:
    """One gradient step on a block of words, for the weights of all their features.

    Each row of weights has its own step size, which falls with the squares of its slopes.
    """
    weighed = [weights.take(own, axis=0) for own in rows]
    slope, sums = _slot_weights(start, nodes, weighed)
    slope /= sums
    slope.reshape(-1)[np.arange(0, slope.size, SLOTS) + slots] -= 1
    # Most rows are used once. The others need sums of their slopes, and are written last.
    often, steps, first = _used_often(rows)
    shared, shared_squares = weights.take(often, axis=0), squares.take(often)
    once_squares = squares.take(rows)
    once_squares += _mean_squares(slope)
    squares[rows.ravel()] = once_squares.ravel()
    change = np.empty_like(slope)
    for own, known, rates in zip(rows, weighed, np.float32(LEARNING_RATE) / np.sqrt(once_squares)):
        known -= np.multiply(slope, rates[:, None], out=change)
        _put_rows(weights, own, known)
    slope = _group_sums(slope, steps, first)
    shared_squares += _mean_squares(slope)
    squares[often] = shared_squares
    shared -= slope * (np.float32(LEARNING_RATE) / np.sqrt(shared_squares))[:, None]
    _put_rows(weights, often, shared)


def _put_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """``table[rows] = values``, faster as each row is moved as one item."""
    table.view(f"V{4 * SLOTS}").reshape(-1).put(rows, values.view(f"V{4 * SLOTS}"), mode="clip")


def _mean_squares(slopes: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", slopes, slopes) / np.float32(SLOTS)


def _used_often(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The rows that occur more than once, the steps that use them, row by row, and where each row's steps begin."""
    used = (rows << _STEP_BITS | np.arange(rows.shape[1])).astype(np.uint32).ravel()
    used.sort()
    ordered = used >> _STEP_BITS
    same = ordered[1:] == ordered[:-1]
    shared = np.flatnonzero(np.append(same, False) | np.append(False, same))
    first = np.flatnonzero(~np.append(False, same).take(shared))
    return ordered.take(shared.take(first)).astype(np.int64), used.take(shared).astype(np.int64) & (1 << _STEP_BITS) - 1, first


def _group_sums(slopes: np.ndarray, steps: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The sum of the slopes at each group's steps. Groups have two steps or more, and most have two."""
    sums = slopes.take(steps.take(first), axis=0)
    sums += slopes.take(steps.take(first + 1), axis=0)
    others = np.diff(first, append=len(steps)) - 2
    larger = np.flatnonzero(others)
    if len(larger):
        left = np.ones(len(steps), dtype=bool)
        left[first] = left[first + 1] = False
        others = others.take(larger)
        sums[larger] += np.add.reduceat(slopes.take(steps[left], axis=0), np.cumsum(others) - others, axis=0)
    return sums


def _averaged(parts: DataFrame, weights: np.ndarray) -> np.ndarray:
    """The mean of the partitions' weights by the words they saw, each block of rows added up by one task."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter[int] = Counter()
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                block = np.frombuffer(row["weights"], dtype=np.float16).astype(np.float32) * np.float32(row["words"])
                total[row["block"]] = total[row["block"]] + block if row["block"] in total else block
                words[row["block"]] += row["words"]
        for block, table in total.items():
            mean = (table / np.float32(words[block])).astype(np.float16)
            yield pa.RecordBatch.from_pydict({"block": [block], "words": [words[block]], "weights": [mean.tobytes()]}, schema=_SENT)

    result = weights.copy()
    for row in parts.repartition("block").mapInArrow(add, parts.schema).collect():
        block = np.frombuffer(row["weights"], dtype=np.float16).reshape(-1, SLOTS)
        result[row["block"] * _ROWS_SENT :][: len(block)] = block
    return result


_SENT = pa.schema([("block", pa.int32()), ("words", pa.int64()), ("weights", pa.binary())])


def train_weights(texts: DataFrame, tree: WordTree, distinct: int) -> np.ndarray:
    """Weights of all slots for each row that features are hashed to."""
    rows = min(MAX_ROWS, 1 << max(10, ceil(log(max(1, distinct / WORDS_PER_ROW), 2))))
    weights = np.zeros((rows, SLOTS), dtype=np.float32)
    for _ in range(PASSES):
        sent = texts.sparkSession.sparkContext.broadcast((tree, weights))

        def improved(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            tree, own = sent.value[0], _aligned(sent.value[1])
            start, squares, seen = tree.start(), np.full(len(own), 1e-2, dtype=np.float32), 0
            for texts in (part for batch in batches for part in _slices(batch.column(0))):
                words, starts = _tokens(texts)
                hashes = _hashes(words)
                found, contexts = tree.find(hashes), _contexts(hashes, starts)
                for at, nodes, slots in _blocks(tree, hashes, found):
                    _improve(own, squares, start, _rows(contexts.take(at, axis=1), nodes, len(own)), nodes, slots)
                seen += len(words)
            if seen:
                for i in range(0, len(own), _ROWS_SENT):
                    block = own[i : i + _ROWS_SENT].astype(np.float16).tobytes()
                    yield pa.RecordBatch.from_pydict({"block": [i // _ROWS_SENT], "words": [seen], "weights": [block]}, schema=_SENT)

        weights = _averaged(texts.select("text").mapInArrow(improved, "block int, words bigint, weights binary"), weights)
    return weights


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each word, and the end, occurs in the texts: ``word`` (binary) and ``n``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[bytes] = Counter()
            for texts in _slices(batch.column(0)):
                found.update(_tokens(texts)[0])
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], ["word", "n"])

    return texts.select("text").mapInArrow(counted, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Model:
    """What scoring needs besides the counts of rare words."""

    train_tokens: int
    distinct: int
    tree: WordTree
    #: Logarithms of the counts plus one of the tree's frequent words.
    frequent: np.ndarray
    weights: np.ndarray


def train(texts: DataFrame) -> tuple[Model, DataFrame]:
    """The model of a collection with a column ``text``, and the table of all its word counts."""
    counts = stored(word_counts(texts), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    table = counts.where(F.col("n") * WORDS_PER_FREQUENT >= total).select(F.xxhash64("word").alias("hash"), "n").toArrow()
    hashes, numbers = table["hash"].to_numpy().astype(np.uint64), table["n"].to_numpy()
    tree = word_tree(counts, distinct, hashes, numbers)
    return Model(total, distinct, tree, np.log10(numbers[np.argsort(hashes)] + 1), train_weights(texts, tree, distinct)), counts


def leaf_scores(model: Model, start: np.ndarray, hashes: np.ndarray, starts: np.ndarray, found: np.ndarray) -> np.ndarray:
    """For each word, the log10 probability of its leaf in context less the logarithm of the leaf's size.

    With the logarithm of the word's count plus one added, this is the log10 probability of the word.
    """
    contexts, logs = _contexts(hashes, starts), np.empty(len(hashes))
    for i in range(0, len(hashes), _WORDS_AT_ONCE):
        part = slice(i, i + _WORDS_AT_ONCE)
        at, nodes, slots = model.tree.steps(hashes[part], found[part])
        taken = np.empty(len(at))
        for k in range(0, len(at), _STEPS_AT_ONCE):
            steps = slice(k, k + _STEPS_AT_ONCE)
            rows = _rows(contexts.take(at[steps] + i, axis=1), nodes[steps], len(model.weights))
            weighed, sums = _slot_weights(start, nodes[steps], (model.weights.take(own, axis=0) for own in rows))
            taken[steps] = weighed.take(np.arange(0, weighed.size, SLOTS) + slots[steps]) / sums[:, 0]
        # Steps are in order of their levels, so the last one written is that to the leaf.
        last = np.empty(len(hashes[part]), dtype=np.int64)
        last[at] = np.arange(len(at))
        sizes = model.tree.sizes.take((nodes * SLOTS + slots).take(last))
        logs[part] = np.bincount(at, np.log10(np.maximum(taken, 1e-30)), len(last)) - np.log10(sizes)
    return logs


def _partial_scores(text: Column, model: Model, spark: SparkSession) -> Column:
    """What can be told of a text without the counts of rare words, and a list of its rare words."""
    sent = spark.sparkContext.broadcast(model)

    def slice_scores(texts: pa.Array, model: Model, start: np.ndarray) -> pa.StructArray:
        words, starts = _tokens(texts)
        hashes = _hashes(words)
        found = model.tree.find(hashes)
        logs = np.where(found < 0, 0, model.frequent[found]) if len(model.frequent) else np.zeros(len(words))
        rare = np.flatnonzero(found < 0)
        bounds = np.append(starts, len(words))
        known = np.add.reduceat((found >= 0).astype(np.int64), starts)
        lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, bounds), pa.int32()), pa.array([words[i] for i in rare], pa.binary()))
        sums = [np.add.reduceat(x, starts) for x in (logs, leaf_scores(model, start, hashes, starts, found))]
        return pa.StructArray.from_arrays([pa.array(np.diff(bounds)), pa.array(known), *map(pa.array, sums), lists], ["n_tokens", "n_known", "counts", "classes", "rare"])

    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        start, model = sent.value.tree.start(), replace(sent.value, weights=_aligned(sent.value.weights))
        for texts in batches:
            yield pa.concat_arrays([slice_scores(part, model, start) for part in _slices(texts)])

    return F.arrow_udf(scored, "struct<n_tokens:bigint, n_known:bigint, counts:double, classes:double, rare:array<binary>>")(text)


def score_texts(docs: DataFrame, model: Model, counts: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``score`` is the model's log10 probability of the text with its end, ``base_score`` that of single
    words by their counts plus one. Null and empty texts consist of their end. Unknown words have
    the probability of one word seen no time, in each leaf. Repeated rows are scored alike.
    """
    parts = docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), _partial_scores(F.col(text_col), model, docs.sparkSession).alias("p"))
    parts = stored(parts.select("id", "row", "p.*"), "scores")
    rare = parts.select("row", F.explode("rare").alias("word")).join(counts, "word")
    rare = rare.groupBy("row").agg(F.count("*").alias("found"), F.sum(F.log10(F.col("n") + 1)).alias("logs"))
    logs = F.col("counts") + F.coalesce("logs", F.lit(0.0))
    return parts.drop("rare").join(rare, "row", "left").select(
        F.col("id").alias(id_col),
        "n_tokens",
        (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"),
        (logs - F.col("n_tokens") * log10(model.train_tokens + model.distinct + 1)).alias("base_score"),
        (logs + F.col("classes")).alias("score"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of all documents under a model that a seventh of the ids is held out from."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    model, counts = train(docs.where(~held_out))
    return score_texts(docs, model, counts).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.train_tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
