"""Every value of jobs whose results are easiest to state in Python, over the stored tables and the odd ones."""

from __future__ import annotations

import html
import json
import math
import os
import re
from collections import defaultdict

import pytest
import regex

from quarry.plans import charts, orders, sales
from quarry.session import work_dir
from quarry.sources.tables import read_table
from tests.conftest import same_rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def _rows(spark, folder, name):
    return read_table(spark, folder, name).collect()


def _number(value):
    """A JSON number, or text that holds a decimal number."""
    if isinstance(value, str):
        return float(value) if re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", value, re.ASCII) else None
    return value if isinstance(value, (int, float)) and not isinstance(value, bool) else None


def test_order_lists(spark, folder):
    lists = defaultdict(list)
    for r in _rows(spark, folder, "shop_orders"):
        if r.order_id is not None:
            lists[r.order_id] += [r.quantity_ordered] if r.quantity_ordered is not None else []
    lists = {k: sorted(q) for k, q in lists.items()}
    fold = [(k, q, [x * x for x in q], [x for x in q if x % 2 == 0], math.prod(q) if abs(math.prod(q)) < 2**63 else None) for k, q in lists.items()]
    assert same_rows(orders.order_quantity_fold(spark, folder).collect(), fold)

    def without_one(q):
        return q[: q.index(1)] + q[q.index(1) + 1 :] if 1 in q else q

    edits = [(k, q, q + [1], [0] + q, [0] + q[1:] if q else [], without_one(q), q[:-1], []) for k, q in lists.items()]
    assert same_rows(orders.order_quantity_edits(spark, folder).collect(), edits)


def test_product_texts(spark, folder):
    products = {r.product for r in _rows(spark, folder, "shop_orders")} - {None}
    want = [(p, p[:5], p[-1:], p[::-1], f"{p}-{p}", p.strip()) for p in products]
    assert same_rows(sales.product_text_reshape(spark, folder).collect(), want)


def _films(page):
    script = re.search(charts.C.JSONLD_SCRIPT, page.html or "")
    try:
        items = json.loads(script[1])["itemListElement"] if script else None
    except (ValueError, KeyError, TypeError):
        return
    for rank, element in enumerate(items if isinstance(items, list) else [], 1):
        item = element.get("item") if isinstance(element, dict) else None
        item = item if isinstance(item, dict) else {}
        rating = item.get("aggregateRating") if isinstance(item.get("aggregateRating"), dict) else {}
        text = lambda name: item[name] if isinstance(item.get(name), str) else None
        votes = _number(rating.get("ratingCount"))
        time = re.fullmatch(r"PT(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)S)?", text("duration") or "")
        minutes = 60 * int(time[1] or 0) + int(time[2] or 0) if time else None
        yield (
            page.page_id, rank, html.unescape(text("name") or ""), _number(rating.get("ratingValue")), votes, text("genre"), text("contentRating"), minutes, text("url"),
        )


def test_chart_items(spark, folder):
    pages = {r.page_id: r for r in _rows(spark, folder, "chart_pages")}
    assert same_rows(charts.chart_jsonld_export(spark, folder).collect(), [film for page in pages.values() for film in _films(page)])
