"""Small hand-made cases for cleaning, labels, validation, extraction and array edits."""

from __future__ import annotations

import io
import zipfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quarry.functions.cleaning import clean_money, parse_iso_date, whole_number
from quarry.operators import arrays as A
from quarry.operators import charts as C
from quarry.operators import code as K
from quarry.operators.columns import age_band, eligibility, grade
from quarry.operators.validation import assert_rows
from quarry.session import work_dir


def _one(spark, expr, value, ddl="string"):
    return spark.createDataFrame([(value,)], f"x {ddl}").select(expr(F.col("x")).alias("y")).first().y


@pytest.mark.parametrize(
    "text,expected",
    [("$1,234.50", Decimal("1234.50")), ("-$12.99", Decimal("-12.99")), ("37.99", Decimal("37.99")), ("N/A", None),
     ("", None), ("12..50", None), ("USD 19.99", None), ("$--", None), (None, None), ("12.50\n", None)],
)
def test_clean_money(spark, text, expected):
    assert _one(spark, clean_money, text) == expected


@pytest.mark.parametrize("text,ok", [("2019-02-28", True), ("2019-02-30", False), ("19/07/2019", False), ("2019-7-1", False), ("", False)])
def test_parse_iso_date(spark, text, ok):
    assert (_one(spark, parse_iso_date, text) is not None) == ok


@pytest.mark.parametrize(
    "text,value",
    [("25", 25), (" 25", 25), ("25.0", 25), ("25.5", None), ("1e2", None), ("twenty-five", None), ("-3", -3), ("٣٥", None), ("", None)],
)
def test_whole_number(spark, text, value):
    assert _one(spark, whole_number, text) == value


def test_age_labels(spark):
    rows = spark.createDataFrame([(a,) for a in [-1, 0, 12, 13, 19, 20, 45, 46, 18, None]], "a long")
    got = rows.select("a", age_band("a").alias("b"), eligibility("a").alias("e"), grade("a").alias("g")).collect()
    bands = {r.a: r.b for r in got}
    assert bands == {-1: None, 0: "child", 12: "child", 13: "teenager", 19: "teenager", 20: "adult", 45: "adult", 46: "senior citizen", 18: "teenager", None: None}
    assert {r.a: r.e for r in got}[18] == "just okay"
    assert {r.a: r.g for r in got}[-1] == "F"


def test_assert_rows_fails_with_message(spark):
    df = spark.createDataFrame([(1, 5), (2, -1)], "id int, v int")
    with pytest.raises(Exception, match="must be positive"):
        assert_rows(df, F.col("v") > 0, "v must be positive").select("id").collect()
    assert assert_rows(df, F.col("v") > -5, "never").count() == 2


def test_runtime_minutes(spark):
    got = [_one(spark, C.runtime_minutes, d) for d in ["PT2H22M", "PT45M", "PT30S", "", None, "P1DT2H", "PT1.5H"]]
    assert got == [142, 45, 0, None, None, None, None]


def test_list_items_parser():
    page = (
        "<ul><li><a href='/chart/'>Home</a><li><div><a href='/title/tt0111161/?ref_=chttp_t_1' class='x ipc-title-link-wrapper'>"
        "1. The &amp; Film</a><span aria-label='Film rating: 9.3'>9.3<span> (3.2M)</span></span></div></li>"
        "<li><a href='/title/tt0000002/'>Two<br></a></li></ul>"
    )
    got = C.parse_list_items("https://site.example/chart/top/", page)
    assert got[0] == (1, "1. The & Film", 9.3, "3.2M", "https://site.example/title/tt0111161/?ref_=chttp_t_1")
    assert got[1] == (2, "Two", None, None, "https://site.example/title/tt0000002/")


def test_function_complexity():
    src = (
        "def ship(parcel, rush):\n    for box in parcel:\n        if box.heavy or rush:\n            box.mark()\n"
        "    def label(names):\n        return [n for n in names if n]\n    return None if rush else label(parcel)\n"
    )
    got = {name: (line, c) for name, line, c in K.function_complexities(src)}
    assert got == {"ship": (1, 5), "label": (5, 3)}
    assert K.node_counts("def broken(:\n") is None
    assert K.node_counts("") == [("Module", 1)]


def _xlsx(rows_xml: str, sheet: str = "Employees") -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
                   f'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>'
                   f'<sheet name="{sheet}" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", '<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
                   "<si><t>IT</t></si><si><r><t>H</t></r><r><t>R</t></r></si></sst>")
        z.writestr("xl/worksheets/sheet1.xml", '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
                   f"<sheetData>{rows_xml}</sheetData></worksheet>")
    return buf.getvalue()


def test_array_edits(spark):
    df = spark.createDataFrame([([1, 2, 1, 3],), ([],)], "q array<int>")
    out = df.select(
        A.edit("q", "remove_first", 1).alias("r"), A.edit("q", "insert", 1, 9).alias("i"),
        A.edit("q", "pop").alias("p"), A.rotate_left("q", 2).alias("rot"),
    ).collect()
    assert out[0].r == [2, 1, 3] and out[0].i == [1, 9, 2, 1, 3] and out[0].p == [1, 2, 1] and out[0].rot == [1, 3, 1, 2]
    assert out[1].r == [] and out[1].p == [] and out[1].rot == []
