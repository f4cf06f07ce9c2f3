"""Validation of nested records: hand-made cases, and stored API bodies against a plain JSON walk."""

from __future__ import annotations

import json
import os
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

from quarry.operators.schemas import schema_errors
from quarry.plans import api

ADDRESS = StructType([StructField("city", StringType(), False), StructField("zip", StringType(), True, {"pattern": "[0-9]{5}"})])
PERSON = StructType(
    [
        StructField("name", StringType(), False),
        StructField("age", IntegerType(), False, {"min": 0, "max": 120}),
        StructField("role", StringType(), True, {"allowed": ["admin", "guest"]}),
        StructField("active", BooleanType(), True),
        StructField("address", ADDRESS, False),
        StructField("tags", ArrayType(StringType(), True), True),
    ]
)
# Made-up sign-up records and the errors they must give.
CASES = [
    ({"name": "Ada", "age": "36", "address": {"city": "Pune"}, "other": 1}, []),
    ({"name": "Ada", "age": 36.0, "role": None, "active": True, "address": {"city": "Pune", "zip": "41100"}, "tags": ["a", None]}, []),
    ({"name": 5, "age": 36.5, "address": {}}, [("name", "wrong_type"), ("age", "wrong_type"), ("address.city", "missing")]),
    ({"name": "Bo", "age": 130, "role": "owner", "active": "yes", "address": {"city": None, "zip": "4110"}, "tags": ["a", 2, {}]},
     [("age", "out_of_range"), ("role", "not_allowed"), ("active", "wrong_type"), ("address.city", "wrong_type"), ("address.zip", "bad_format"), ("tags[1]", "wrong_type"), ("tags[2]", "wrong_type")]),
    ({"age": -1, "address": []}, [("name", "missing"), ("age", "out_of_range"), ("address", "wrong_type")]),
    ([], [("$", "wrong_type")]),
    (None, [("$", "wrong_type")]),
]


def test_nested_records(spark):
    rows = spark.createDataFrame([(i, json.dumps(body)) for i, (body, _) in enumerate(CASES)], "i int, body string")
    found = rows.select("i", schema_errors(F.parse_json("body"), PERSON).alias("e")).collect()
    assert {r.i: [tuple(e) for e in r.e] for r in found} == {i: want for i, (_, want) in enumerate(CASES)}


def test_rows_of_a_table(spark):
    rows = spark.sql("SELECT 'Ada' AS name, ' 36' AS age, named_struct('city', 'Pune') AS address UNION ALL SELECT NULL, 'x', named_struct('city', NULL)")
    found = rows.select(schema_errors(F.to_variant_object(F.struct("*")), PERSON).alias("e")).collect()
    assert [[e.path for e in r.e] for r in found] == [[], ["name", "age", "address.city"]]


def _number(value):
    if isinstance(value, str) and re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", value, re.ASCII):
        return float(value)
    return value if isinstance(value, (int, float)) and not isinstance(value, bool) else None


NEWS = {"totalResults": int, "articles": [{"title": str, "url": str, "source": {"name": str}}]}
QUOTE = {"chart": {"result": [{"meta": {"symbol": str, "currency": str, "regularMarketPrice": float}}]}}


def _walk(value, declared, path=""):
    if isinstance(declared, dict) and isinstance(value, dict):
        for name, kind in declared.items():
            here = f"{path}.{name}".strip(".")
            yield from _walk(value[name], kind, here) if name in value else [(here, "missing")]
    elif isinstance(declared, list) and isinstance(value, list):
        for i, item in enumerate(value):
            yield from _walk(item, declared[0], f"{path}[{i}]")
    elif declared is str and isinstance(value, str) or declared is float and _number(value) is not None:
        return
    elif declared is int and _number(value) is not None and _number(value) % 1 == 0:
        return
    else:
        yield path or "$", "wrong_type"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_api_bodies_match_a_plain_walk(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    want = set()
    for r in api.responses(spark, folder).where("status = 200").collect():
        declared = {"news": NEWS, "quote": QUOTE}.get(r.api)
        try:
            body = json.loads(r.body or "")
        except ValueError:
            want |= {(r.response_id, "$", "invalid_json")} if declared else set()
            continue
        want |= {(r.response_id, *e) for e in _walk(body, declared)} if declared else set()
    got = [tuple(r) for r in api.api_body_validation(spark, folder).collect()]
    assert set(got) == want and len(want) > 3


def test_weekly_latency_is_close_to_exact(spark, medium):
    """The share of the week's latencies up to each percentile is within 2 % of what was asked for."""
    seen = [(r.api, r.day, r.elapsed_ms) for r in api.responses(spark, medium).where("elapsed_ms is not null").selectExpr("api", "date(requested_at) as day", "elapsed_ms").collect()]
    rows = api.api_weekly_latency(spark, medium).collect()
    assert {(r.api, r.day) for r in rows} == {(a, d) for a, d, _ in seen}
    for r in rows[::7]:
        week = [ms for a, d, ms in seen if a == r.api and 0 <= (r.day - d).days < 7]
        assert r.n == len(week)
        for p in api.PERCENTILES:
            below, through = (sum(ms < r[f"p{p}"] for ms in week), sum(ms <= r[f"p{p}"] for ms in week))
            assert below / len(week) - 0.02 <= p / 100 <= through / len(week) + 0.02
