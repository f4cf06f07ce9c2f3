"""Personal data in texts: patterns, and a skip-chain conditional random field over mentions.

Patterns find well-formed e-mail addresses, IP addresses, card and phone numbers. The same data
often returns in another form, such as a phone number without its country code. So every mention,
a run with an at sign or enough digits, becomes a node of a conditional random field. Its label
depends on its shape, the word before it, the mention before it, and, over skip links, on a mention with
the same digits or letters. Loopy message passing makes the labels of such mentions agree.

The field is trained on the whole collection, with the patterns' finds as labels: Spark counts
shapes and pairs of labels, and all weights are fitted to those counts. What is like a find but isn't one
itself is left out there, as its label is what the field is asked for.
"""

from __future__ import annotations

import re
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
LABELS = ("none", *KINDS)
#: A mention gets a label if its probability is at least this.
MIN_PROBABILITY = 0.8
MESSAGE_ROUNDS = 10
#: Pairs of each two labels that are assumed before any is seen.
_PRIOR_PAIRS = 0.1
#: Words before a mention share so many features, by their hashes.
_CUES = 32
#: Digits of the longest data. Longer runs are several mentions.
_MOST_DIGITS = 19

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: A run with an at sign, or of at least seven digits with usual separators.
_MENTION = re.compile(r"[^\s@<>,;]{1,64}@[^\s@<>,;]{1,255}|\+?\(?[0-9](?:[ ().-]{0,2}[0-9]){6,}")
_DIGIT_RANGES = ((0, 0), (1, 6), (7, 8), (9, 11), (12, 15), (16, 19), (20, 10**9))


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def _is_octet(digits: str) -> bool:
    """Whether a number of any length is at most 255."""
    value = digits.lstrip("0") or "0"
    return len(value) <= 3 and int(value) <= 255


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Well-formed data as (start, kind number, end), in order. Matches of one kind don't overlap."""
    spans = []
    free = 0
    for m in _DOMAIN.finditer(text):
        before = text[max(free, text.rfind("@", free, m.start()) + 1) : m.start()]
        if size := len(before) - len(before.rstrip(_LOCAL)):
            spans.append((m.start() - size, 0, m.end()))
            free = m.end()
    spans += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(_is_octet(p) for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if 12 <= len(digits := _digits(m[0])) <= 19 and passes_luhn(digits):
            spans.append((m.start(), 2, m.end()))
    spans += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(spans)


def _features(text: str, start: int, end: int) -> tuple[int, ...]:
    """What the field sees of a mention: counts and marks, each one of a few values, and the word before it."""
    mention = text[start:end]
    digits = _digits(mention)
    before = re.findall(r"[^\W\d_]+", text[max(0, start - 40) : start])
    return (
        next(i for i, (a, b) in enumerate(_DIGIT_RANGES) if a <= len(digits) <= b),
        int("@" in mention),
        min(mention.count("."), 4),
        int(mention.startswith("+")),
        int("(" in mention),
        int(" " in mention or "-" in mention),
        int(12 <= len(digits) <= 19 and passes_luhn(digits)),
        crc32(before[-1].lower().encode()) % _CUES if before else 0,
    )


def _mentions(text: str, spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Mentions as (start, end, label number); a mention has the label of a pattern's find that overlaps it."""
    found = []
    for m in _MENTION.finditer(text):
        if "@" in m[0] or len(_digits(m[0])) <= _MOST_DIGITS:
            found.append(m.span())
        else:
            found += [(m.start() + n.start(), m.start() + n.end()) for n in re.finditer(r"\S+", m[0]) if len(_digits(n[0])) >= 7]
    return [(start, end, next((kind + 1 for a, kind, b in spans if a < end and b > start), 0)) for start, end in found]


def _likeness(mention: str) -> str:
    """Equal for mentions that repeat each other: the last seven digits, or the letters before the at sign."""
    return mention.partition("@")[0].lower() if "@" in mention else _digits(mention)[-7:]


def _links(text: str, mentions: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Pairs of mentions: neighbours (0), and all that are like each other with one of them (1), a pattern's find if there is one."""
    links = [(i - 1, i, 0) for i in range(1, len(mentions))]
    keys = [_likeness(text[start:end]) for start, end, _ in mentions]
    centre: dict[str, int] = {}
    for i in sorted(range(len(mentions)), key=lambda i: not mentions[i][2]):
        if centre.setdefault(keys[i], i) != i:
            links.append((centre[keys[i]], i, 1))
    return links


def observations(text: Column) -> Column:
    """What a text adds to the training counts: the shape and label of its mentions, and the labels of linked ones.

    Each is a list of numbers, with 0 in front for a mention and 1 or 2 for the two sorts of link.
    """

    def found(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.to_pylist():
            mentions = _mentions(text, pattern_spans(text)) if text else []
            pairs = _links(text, mentions)
            open_ones = {j for i, j, sort in pairs if sort and mentions[i][2] and not mentions[j][2]}
            seen = [[0, label, *_features(text, a, b)] for i, (a, b, label) in enumerate(mentions) if i not in open_ones]
            rows.append(seen + [[1 + sort, mentions[i][2], mentions[j][2]] for i, j, sort in pairs if not {i, j} & open_ones])
        return pa.array(rows, pa.list_(pa.list_(pa.int32())))

    return F.arrow_udf(found, "array<array<int>>")(text)


_FEATURE_SIZES = (len(_DIGIT_RANGES), 2, 5, 2, 2, 2, 2, _CUES)


def _one_hot(shapes: np.ndarray) -> np.ndarray:
    return np.concatenate([np.eye(n)[shapes[:, i]] for i, n in enumerate(_FEATURE_SIZES)], axis=1)


def train(texts: DataFrame, text_col: str = "text") -> tuple[np.ndarray, np.ndarray]:
    """Weights of shapes by label, and of label pairs for both sorts of link, from a whole collection.

    Shapes and pairs have a fixed number of values, so their counts are small whatever the size of
    the collection. The shape weights maximise the likelihood of the labels by gradient steps.
    """
    counts = texts.select(F.explode(observations(F.col(text_col))).alias("seen")).groupBy("seen").count().collect()
    pairs = np.full((2, len(LABELS), len(LABELS)), _PRIOR_PAIRS)
    for seen, n in counts:
        if seen[0]:
            pairs[seen[0] - 1, seen[1], seen[2]] += n
    pairs = pairs + pairs.transpose(0, 2, 1)
    shares = pairs.sum(axis=2, keepdims=True) / pairs.sum(axis=(1, 2), keepdims=True)
    links = np.log(pairs / pairs.sum(axis=(1, 2), keepdims=True) / (shares * shares.transpose(0, 2, 1)))
    seen = [(row[0], row[1]) for row in counts if not row[0][0]]
    if not seen:
        return np.zeros((sum(_FEATURE_SIZES), len(LABELS))), links
    x, y, n = _one_hot(np.array([s[2:] for s, _ in seen])), np.eye(len(LABELS))[[s[1] for s, _ in seen]], np.array([float(n) for _, n in seen])
    weights, step = np.zeros((x.shape[1], len(LABELS))), 1.0
    for _ in range(2000):
        expected = np.exp(x @ weights - (x @ weights).max(axis=1, keepdims=True))
        expected /= expected.sum(axis=1, keepdims=True)
        weights += step * (x.T @ ((y - expected) * n[:, None]) / n.sum() - 1e-4 * weights)
    return weights, links


def label_probabilities(nodes: np.ndarray, links: list[tuple[int, int, int]], weights: np.ndarray) -> np.ndarray:
    """Label probabilities of linked nodes by loopy message passing.

    ``nodes`` has a row of log weights for each node, ``weights`` a matrix for each sort of link.
    """
    beliefs = nodes.copy()
    if links:
        a, b, sort = np.array(links).T
        source, target = np.concatenate([a, b]), np.concatenate([b, a])
        pair = np.exp(np.concatenate([weights[sort], weights[sort].transpose(0, 2, 1)]))
        back = np.roll(np.arange(len(source)), len(a))
        messages = np.zeros((len(source), nodes.shape[1]))
        for _ in range(MESSAGE_ROUNDS):
            sent = beliefs[source] - messages[back]
            sent = np.exp(sent - sent.max(axis=1, keepdims=True))
            fresh = np.log(np.einsum("ei,eij->ej", sent, pair))
            messages = 0.5 * messages + 0.5 * (fresh - fresh.max(axis=1, keepdims=True))
            beliefs = nodes.copy()
            np.add.at(beliefs, target, messages)
    out = np.exp(beliefs - beliefs.max(axis=1, keepdims=True))
    return out / out.sum(axis=1, keepdims=True)


def _added(text: str, spans: list[tuple[int, int, int]], model: tuple[np.ndarray, np.ndarray]) -> list[tuple[int, int, int]]:
    """Mentions outside the patterns' finds that the field labels as personal data."""
    mentions = _mentions(text, spans)
    if all(label for _, _, label in mentions):
        return []
    nodes = _one_hot(np.array([_features(text, a, b) for a, b, _ in mentions])) @ model[0]
    for i, (_, _, label) in enumerate(mentions):
        if label:
            nodes[i] = np.where(np.arange(len(LABELS)) == label, 0, -30)
    found = label_probabilities(nodes, _links(text, mentions), model[1])
    best = found.argmax(axis=1)
    return [(a, int(k) - 1, b) for (a, b, label), k, p in zip(mentions, best, found.max(axis=1)) if k and not label and p >= MIN_PROBABILITY]


def personal_data(text: Column, model: tuple[np.ndarray, np.ndarray]) -> Column:
    """A list of the personal data in a text: ``kind``, ``start``, ``end`` and whether a ``pattern`` found it.

    Offsets count code points, the end exclusive; the list is in order of start, then of kind as in
    KINDS. Null and empty texts have none. Repeated data is listed each time.
    """

    def found(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.to_pylist():
            spans = pattern_spans(text) if text else []
            all_spans = [(*s, True) for s in spans] + [(*s, False) for s in (_added(text, spans, model) if text else ())]
            rows.append([{"kind": KINDS[k], "start": a, "end": b, "pattern": p} for a, k, b, p in sorted(all_spans)])
        return pa.array(rows, pa.list_(pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "pattern": pa.bool_()})))

    return F.arrow_udf(found, "array<struct<kind:string, start:int, end:int, pattern:boolean>>")(text)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the number of pattern finds of each kind, their digest, and all spans as text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = docs.select("doc_id", personal_data(F.col("text"), train(docs)).alias("found"))
    base = F.filter("found", lambda s: s.pattern)
    kinds = F.transform(base, lambda s: s.kind)
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))
