"""Subjects and reply links of mailbox discussions."""

from __future__ import annotations

import re
from collections.abc import Iterator
from email import message_from_bytes
from email.errors import HeaderParseError
from email.header import decode_header

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.components import connected_components
from quarry.operators.mail import as_text

_REPLY_MARKS = re.compile(r"(?:(?:re|fwd?)(?:\[[0-9]+\])?:\s*)+", re.IGNORECASE)


def decoded_header(stored: str) -> str:
    """A header's whole text: folded lines joined, encoded words decoded, other bytes read as UTF-8."""
    text = re.sub(r"[\r\n]+", "", stored.encode("utf-8", "surrogateescape").decode("utf-8", "replace"))
    try:
        parts = decode_header(text)
    except (HeaderParseError, ValueError):
        return text
    # Beside encoded words, the parser returns plain text in this escaped form.
    return "".join(p if isinstance(p, str) else as_text(p, charset) if charset else p.decode("raw-unicode-escape", "replace") for p, charset in parts)


def thread_subject(subject: str) -> str:
    """A subject in lower case, with single spaces and without the marks of replies and forwards."""
    text = " ".join(subject.split())
    marks = _REPLY_MARKS.match(text)
    return text[marks.end() if marks else 0 :].lower()


def discussion_headers(messages: DataFrame) -> DataFrame:
    """One row per message (``mailbox``, ``seq``) with ``thread_subject`` and the ``ids`` of itself and what it answers.

    Only a message's own headers count. Repeated fetches are dropped after the headers are read, so
    that whole messages are not moved between tasks.
    """

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            subjects, ids = [], []
            for raw in batch["raw"]:
                headers: dict[str, str] = {}
                for name, value in message_from_bytes(bytes(raw or b"")).raw_items():
                    headers.setdefault(name.lower(), str(value))
                links = " ".join(decoded_header(headers.get(name, "")) for name in ("message-id", "in-reply-to"))
                subjects.append(thread_subject(decoded_header(headers.get("subject", ""))))
                ids.append(sorted(set(re.findall(r"<([^<>]+)>", links))))
            yield batch[["mailbox", "seq"]].assign(thread_subject=subjects, ids=ids)

    found = messages.select("mailbox", "seq", "raw").mapInPandas(parse, "mailbox string, seq bigint, thread_subject string, ids array<string>")
    return found.dropDuplicates(["mailbox", "seq"])


def reply_threads(messages: DataFrame) -> DataFrame:
    """Each message's thread, named by its smallest ``seq``, and its place in it.

    Messages of one mailbox that share an id belong together, also over other messages. Every
    message is linked to the first one with the same id, so a popular id gives no pairs.
    """
    named = messages.select("mailbox", "seq", F.explode("ids").alias("id"))
    first = named.groupBy(F.col("mailbox").alias("box"), F.col("id").alias("shared")).agg(F.min("seq").alias("first"), F.max("seq").alias("last"))
    linked = named.join(first.where("first < last"), F.expr("mailbox <=> box and id = shared"))
    links = linked.select(F.struct("mailbox", "seq").alias("a"), F.struct("mailbox", F.col("first").alias("seq")).alias("b"))
    threads = connected_components(links).select("node", F.col("component.seq").alias("root"))
    placed = messages.select("mailbox", "seq").join(threads, F.struct("mailbox", "seq").eqNullSafe(F.col("node")), "left")
    placed = placed.select("mailbox", "seq", F.coalesce("root", "seq").alias("thread_seq"))
    position = F.row_number().over(Window.partitionBy("mailbox", "thread_seq").orderBy("seq"))
    return placed.withColumn("position", position.cast("int"))
