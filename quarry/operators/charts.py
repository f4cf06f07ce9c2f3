"""Ranked film charts from stored HTML pages.

Two readings of a page: the first JSON-LD ``ItemList`` script (parsed on the JVM with
the variant type), and the page's list items (parsed per page by the standard
library's tolerant HTML parser inside an Arrow-batched ``mapInPandas``).
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from html.parser import HTMLParser
from urllib.parse import urljoin

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from quarry.operators import json_docs as J

JSONLD_SCRIPT = r"(?is)<script\b[^>]*\btype\s*=\s*[\"']?application/ld\+json[\"']?[^>]*>(.*?)</script"
ISO_DURATION = r"^PT(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?\z"

JSONLD_SCHEMA = (
    "page_id bigint, rank int, title string, rating double, votes bigint, genre string, "
    "content_rating string, runtime_minutes int, url string"
)
LIST_SCHEMA = "page_id bigint, li_position int, rank int, title string, rating double, votes string, item_id string, url string"

ITEM_FIELDS = pa.schema(
    [("page_id", pa.int64()), ("li_position", pa.int32()), ("title", pa.string()), ("rating", pa.float64()), ("votes", pa.string()), ("href", pa.string())]
)
PAGES_AT_ONCE = 16


@pandas_udf(StringType())
def unescape_html(texts: pd.Series) -> pd.Series:
    """HTML character references decoded (named, decimal and hex), as browsers do."""
    return texts.map(lambda t: html.unescape(t) if isinstance(t, str) and "&" in t else t)


def runtime_minutes(col) -> F.Column:
    """60 x hours + minutes of an ISO-8601 'PT..H..M..S' duration; seconds are ignored.

    NULL or empty input and any other form (days, fractions) give NULL.
    """
    d = F.col(col) if isinstance(col, str) else col
    ok = d.rlike(ISO_DURATION)
    hours = F.coalesce(F.nullif(F.regexp_extract(d, ISO_DURATION, 1), F.lit("")).try_cast("int"), F.lit(0))
    minutes = F.coalesce(F.nullif(F.regexp_extract(d, ISO_DURATION, 2), F.lit("")).try_cast("int"), F.lit(0))
    return F.when(ok, hours * 60 + minutes).cast("int")


def jsonld_items(pages: DataFrame) -> DataFrame:
    """One row per element of each page's first JSON-LD ``itemListElement`` array.

    Pages without such a script, with invalid JSON or without the array give no rows.
    """
    script = F.nullif(F.regexp_extract(F.col("html"), JSONLD_SCRIPT, 1), F.lit(""))
    elements = J.get_array(J.parse(script), "$.itemListElement")
    exploded = pages.select("page_id", F.posexplode(elements).alias("i", "el"))
    item = J.get_variant(F.col("el"), "$.item")
    return exploded.select(
        "page_id",
        (F.col("i") + 1).cast("int").alias("rank"),
        unescape_html(F.coalesce(J.get_string(item, "$.name"), F.lit(""))).alias("title"),
        J.get_number(item, "$.aggregateRating.ratingValue", "double").alias("rating"),
        J.get_number(item, "$.aggregateRating.ratingCount", "bigint").alias("votes"),
        J.get_string(item, "$.genre").alias("genre"),
        J.get_string(item, "$.contentRating").alias("content_rating"),
        runtime_minutes(J.get_string(item, "$.duration")).alias("runtime_minutes"),
        J.get_string(item, "$.url").alias("url"),
    )


def item_id(url) -> F.Column:
    """The film id in an item's address, NULL without one."""
    return F.nullif(F.regexp_extract(url, r"/title/(tt[0-9]+)", 1), F.lit(""))


def rank_moves(snapshots: DataFrame, ranks: DataFrame) -> DataFrame:
    """Each film's rank in a chart, beside its rank in the snapshot just before.

    ``snapshots`` has ``page_id``, ``url`` (the chart) and ``fetched_at``; ``ranks`` has ``page_id``,
    ``item_id`` and ``rank``. Pages without any item are no snapshots.
    """
    best = ranks.where(F.col("item_id").isNotNull()).groupBy("page_id", "item_id").agg(F.min("rank").alias("rank"))
    listing = snapshots.join(best.select("page_id").distinct(), "page_id", "left_semi")
    numbered = listing.withColumn("number", F.row_number().over(Window.partitionBy("url").orderBy("fetched_at", "page_id")))
    film = Window.partitionBy("url", "item_id").orderBy("number")
    previous = F.when(F.lag("number").over(film) == F.col("number") - 1, F.lag("rank").over(film))
    moved = best.join(numbered, "page_id").withColumn("previous_rank", previous)
    return moved.select(
        "url", "page_id", "fetched_at", "item_id", "rank", "previous_rank", (F.col("previous_rank") - F.col("rank")).alias("places_gained")
    )


def link_fields(href) -> tuple[F.Column, F.Column, F.Column]:
    """Item id and rank from a chart link (NULL when absent) and the link without its query."""
    h = F.col(href) if isinstance(href, str) else href
    item_id = F.nullif(F.regexp_extract(h, r"/title/(tt[0-9]+)/", 1), F.lit(""))
    rank = F.nullif(F.regexp_extract(h, r"chttp_t_([0-9]+)", 1), F.lit("")).try_cast("int")
    return item_id, rank, F.substring_index(h, "?", 1)


class _ListItemParser(HTMLParser):
    """Collects, for each ``li``, its title links and rated spans at any depth.

    List items close implicitly at the next ``li`` of the same list or at the end of
    the list, as in browsers; void and unclosed inline tags are tolerated.
    """

    def __init__(self, href_part: str, link_class: str, label_prefix: str):
        super().__init__(convert_charrefs=True)
        self.href_part, self.link_class, self.label_prefix = href_part, link_class, label_prefix
        self.lists: list[str] = []  # open ul/ol/li, innermost last
        self.open_items: list[dict] = []
        self.items: list[dict] = []
        self.anchor: dict | None = None
        self.spans: list[dict] = []

    def _close_item(self):
        while self.lists and self.lists[-1] == "li":
            self.lists.pop()
            self.open_items.pop()
            return

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        if tag in ("ul", "ol"):
            self.lists.append(tag)
        elif tag == "li":
            if self.lists and self.lists[-1] == "li":
                self._close_item()
            item = {"links": [], "spans": []}
            self.lists.append("li")
            self.open_items.append(item)
            self.items.append(item)
        elif tag == "a":
            self.anchor = {"href": a.get("href") or "", "classes": (a.get("class") or "").split(), "text": []}
            for item in self.open_items:
                item["links"].append(self.anchor)
        elif tag == "span":
            span = {"label": a.get("aria-label"), "text": []}
            self.spans.append(span)
            if span["label"] is not None and span["label"].startswith(self.label_prefix):
                for item in self.open_items:
                    item["spans"].append(span)

    def handle_endtag(self, tag):
        if tag == "li":
            if "li" in self.lists:
                while self.lists:
                    t = self.lists.pop()
                    if t == "li":
                        self.open_items.pop()
                        break
        elif tag in ("ul", "ol"):
            if tag in self.lists:
                while self.lists:
                    t = self.lists.pop()
                    if t == "li":
                        self.open_items.pop()
                    elif t == tag:
                        break
        elif tag == "a":
            self.anchor = None
        elif tag == "span" and self.spans:
            self.spans.pop()

    def handle_data(self, data):
        if self.anchor is not None:
            self.anchor["text"].append(data)
        for span in self.spans:
            span["text"].append(data)


def parse_list_items(page_url: str, page_html: str, href_part="/title/tt", link_class="ipc-title-link-wrapper",
                     label_prefix="Film rating") -> list[tuple]:
    """(li_position, title, rating, votes, href) for each matching ``li`` of one page."""
    parser = _ListItemParser(href_part, link_class, label_prefix)
    try:
        parser.feed(page_html or "")
        parser.close()
    except Exception:  # a page the parser cannot finish keeps the items read so far
        pass
    out = []
    for item in parser.items:
        matching = [a for a in item["links"] if href_part in a["href"]]
        if not matching:
            continue
        preferred = [a for a in item["links"] if link_class in a["classes"]]
        link = preferred[0] if preferred else matching[0]
        title = "".join(link["text"]).strip()
        href = urljoin(page_url or "", link["href"])
        rating = votes = None
        if item["spans"]:
            span = item["spans"][0]
            num = re.search(r"[0-9.]+", span["label"])
            if num:
                try:
                    rating = float(num.group())
                except ValueError:
                    rating = None
            inner = re.search(r"\(([^)]*)\)", "".join(span["text"]))
            votes = inner.group(1) if inner else None
        out.append((len(out) + 1, title, rating, votes, href))
    return out


def parse_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The list items of pages with ``page_id``, ``url`` and ``html``.

    Few pages at a time become Python texts, as these take several times the memory of the batch.
    """
    for part in (batch.slice(i, PAGES_AT_ONCE) for batch in batches for i in range(0, batch.num_rows, PAGES_AT_ONCE)):
        pages = zip(*(part[name].to_pylist() for name in ("page_id", "url", "html")))
        rows = [(page_id, *item) for page_id, url, body in pages for item in parse_list_items(url, body)]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(zip(*rows), ITEM_FIELDS)], schema=ITEM_FIELDS)


def list_items(pages: DataFrame) -> DataFrame:
    """One row per list item that holds a title link, parsed per page in Python."""
    raw = pages.select("page_id", "url", "html").mapInArrow(
        parse_pages, "page_id bigint, li_position int, title string, rating double, votes string, href string"
    )
    item_id, rank, url = link_fields("href")
    return raw.select("page_id", "li_position", rank.alias("rank"), "title", "rating", "votes", item_id.alias("item_id"), url.alias("url"))


def latest_items(items: DataFrame) -> DataFrame:
    """One row per film id: latest title, rating and votes, first and last sighting and
    the number of distinct snapshots listing it.

    ``items`` holds item_id, page_id, fetched_at, rank, title, rating, votes. The
    latest values come from the row with the greatest (fetched_at, page_id, -rank).
    """
    order = F.struct(F.col("fetched_at"), F.col("page_id"), (-F.col("rank")).alias("r"))
    values = F.struct("title", "rating", "votes")
    agg = items.groupBy("item_id").agg(
        F.max_by(values, order).alias("v"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.countDistinct("page_id").alias("snapshots"),
    )
    return agg.select("item_id", "v.title", "v.rating", "v.votes", "first_seen", "last_seen", "snapshots")
