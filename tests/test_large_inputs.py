"""Jobs whose tasks must stay small when their input grows. All rows are made up."""

from __future__ import annotations

import pyarrow as pa

from quarry.operators import charts
from quarry.operators.sales import exact_dedup
from quarry.session import work_dir


def _small_files(folder, n=300):
    for i in range(n):
        (folder / f"{i}.txt").write_text(f"{i}\nend\n")
    return str(folder)


def test_few_pages_are_parsed_at_once():
    html = "<ul><li><a href='/title/tt1/'>A &amp; B</a></li></ul>"
    n = 2 * charts.PAGES_AT_ONCE
    pages = pa.RecordBatch.from_pydict({"page_id": list(range(n)), "url": ["http://x.example/"] * n, "html": [html] * (n - 1) + [None]})
    parts = [part.to_pylist() for part in charts.parse_pages(iter([pages]))]
    assert [len(part) for part in parts] == [charts.PAGES_AT_ONCE, charts.PAGES_AT_ONCE - 1]
    assert parts[0][3] == {"page_id": 3, "li_position": 1, "title": "A & B", "rating": None, "votes": None, "href": "http://x.example/title/tt1/"}


def test_rows_are_brought_together_before_copies_are_counted(spark):
    counted = exact_dedup(spark.createDataFrame([(1, "a"), (1, "a"), (1, None), (1, None), (2, "a")], "n int, s string"))
    assert sorted((r.n, r.s or "", r.copies) for r in counted.collect()) == [(1, "", 2), (1, "a", 2), (2, "a", 1)]
    plan = exact_dedup(spark.range(5))._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan.split("Exchange", 1)[1]
