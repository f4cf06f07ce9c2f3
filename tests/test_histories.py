"""Jobs over charts, quotes, posts, forms, mail and source files, with expected values written by hand.

All texts, names, numbers and messages are made up.
"""

from __future__ import annotations

import json
from datetime import date, datetime

from quarry.operators.code_style import style_issues
from quarry.operators.discussions import decoded_header, thread_subject
from quarry.plans import api, charts, forms
from quarry.session import work_dir


def _save(spark, name, rows, schema):
    root = work_dir(spark, "test-tables")
    spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _page(*films):
    items = ",".join(f'{{"item": {{"url": "https://films.example/title/{f}/"}}}}' for f in films)
    return f'<script type="application/ld+json">{{"@type": "ItemList", "itemListElement": [{items}]}}</script>'


def test_rank_moves_follow_the_snapshot_before(spark):
    days = [datetime(2019, 5, d) for d in range(1, 6)]
    rows = [(4, "u", days[3], _page("tt2", "tt1")), (1, "u", days[0], _page("tt1", "tt2", "tt1")), (2, "u", days[1], "no list")]
    rows += [(3, "u", days[2], _page("tt2")), (9, "v", days[4], _page("tt1", "xx"))]
    root = _save(spark, "chart_pages", rows + rows[:1], "page_id long, url string, fetched_at timestamp, html string")
    got = {(r.page_id, r.item_id): (r.rank, r.previous_rank, r.places_gained) for r in charts.chart_rank_moves(spark, root).collect()}
    assert got == {
        (1, "tt1"): (1, None, None), (1, "tt2"): (2, None, None), (3, "tt2"): (1, 2, 1),
        (4, "tt2"): (1, 1, 0), (4, "tt1"): (2, None, None), (9, "tt1"): (1, None, None),
    }


def test_daily_bars(spark):
    def body(price):
        return f'{{"chart": {{"result": [{{"meta": {{"regularMarketPrice": {price}}}}}]}}}}'

    rows = [
        (2, "quote", "AB", 200, datetime(2019, 5, 1, 9), body(5)), (1, "quote", "AB", 200, datetime(2019, 5, 1, 9), body('"4.5"')),
        (3, "quote", "AB", 200, datetime(2019, 5, 1, 23, 59), body(3)), (4, "quote", "AB", 500, datetime(2019, 5, 1, 8), body(1)),
        (5, "quote", None, 200, datetime(2019, 5, 2), body(7)), (6, "news", "AB", 200, datetime(2019, 5, 3), body(1)),
    ]
    root = _save(spark, "api_responses", rows, "response_id long, api string, symbol string, status int, requested_at timestamp, body string")
    assert _sorted(api.quote_daily_bars(spark, root)) == [
        ("AB", date(2019, 5, 1), 4.5, 5.0, 3.0, 3.0, 3), (None, date(2019, 5, 2), 7.0, 7.0, 7.0, 7.0, 1),
    ]


def test_nested_map_edits(spark):
    body = '{"chart": {"result": [{"meta": {"currency": "USD", "exchangeName": "X", "chartPreviousClose": 1.5}, "timestamp": [7]}], "error": null}}'
    root = _save(spark, "api_responses", [(1, "quote", "A", body), (2, "quote", "B", None), (3, "quote", "C", '{"chart": {"result": null}}')], "response_id long, api string, symbol string, body string")
    got = {r.response_id: r for r in api.quote_meta_maps(spark, root).collect()}
    assert got[1].currency == "USD" and got[1].previous_close == 1.5 and got[1].tagged["source"] == "quote_api"
    edited = {k: json.loads(v) for k, v in got[1].edited_result.items()}
    assert edited == {"meta": {"currency": "USD", "chartPreviousClose": "1.5", "source": "quote_api"}, "timestamp": [7]}
    assert got[2].edited_result is got[3].edited_result is got[3].meta is None


def test_form_fields_are_cast(spark):
    root = _save(spark, "person_forms", [(1, "31", "7"), (1, "31", "7"), (2, "old", None), (3, " 5 ", "99999999999")], "form_id long, age string, birth_day string")
    assert _sorted(forms.form_typed_fields(spark, root)) == [("1", 31, 7), ("2", None, None), ("3", 5, None)]


def test_register_takes_the_latest_form(spark):
    day = [datetime(2019, 5, d) for d in range(1, 4)]
    rows = [
        (1, "Ann", "31", " Ann@Mail.example ", "7", day[0]), (2, "Anna", " 32.0", "ann@mail.example", "32", day[1]), (2, "Anna", " 32.0", "ann@mail.example", "32", day[1]),
        (3, "Bo", "-3", "bo@x.y.z", " 07 ", day[2]), (4, "Cy", "4", "cy@x", "1", day[0]), (5, "Di", "4", "d i@x.y", "1", day[0]), (6, "Ed", "4", None, "1", day[0]),
        (7, "Flo", "99999999999999999999", "flo@x.y", "3.0", day[0]), (8, "Gus", "4", "g@@x.y", "1", day[0]), (9, "Hal", "4", "h@x..y", "1", day[0]),
    ]
    root = _save(spark, "person_forms", rows, "form_id long, full_name string, age string, email string, birth_day string, submitted_at timestamp")
    assert _sorted(forms.signup_register(spark, root)) == [
        ("ann@mail.example", 2, "Anna", 32, None, 2), ("bo@x.y.z", 3, "Bo", None, 7, 1), ("flo@x.y", 7, "Flo", None, None, 1),
    ]


def test_subjects_without_reply_marks():
    cases = {
        "Re: FW: Re[2]:  Weekly\r\n  Report": "weekly report", "Re-org plan": "re-org plan", "": "", "fwd: re:": "",
        "=?utf-8?q?Re=3A_Caf=C3?=\r\n =?utf-8?q?=A9?= now": "café now", "Re: =?utf-8?b?w7xi?= 日本": "üb 日本",
    }
    assert {s: thread_subject(decoded_header(s)) for s in cases} == cases


def test_coding_standard():
    source = '"""Doc."""\nimport os, sys\nfrom os import *\nclass my_Class:\n \tx = 1 \n@staticmethod\nasync def doIt(a):\n    """."""\n    return a == None != True\n'
    assert style_issues("") == [(1, "no_docstring")]
    assert style_issues("def broken(:\r" + "x" * 80) == [(2, "long_line")]
    found = style_issues(source.replace(" \tx", "\tx"))
    assert found == [
        (2, "multiple_imports"), (3, "wildcard_import"), (4, "class_name"), (4, "no_docstring"), (5, "trailing_space"),
        (7, "function_name"), (9, "bool_comparison"), (9, "none_comparison"),
    ]
    assert style_issues("if x:\n \ty = 1\n")[1:] == [(2, "mixed_indent")]
