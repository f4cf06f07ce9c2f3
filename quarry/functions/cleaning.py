"""Parsing of text columns into exact values, as column expressions.

All of these are built-in Spark expressions, so they run inside whole-stage code
generation and add no Python work.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.columns import as_column
from quarry.functions.text import WHITESPACE

# A plain decimal number after the currency sign and thousands separators are removed.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"
# A calendar date written as yyyy-MM-dd.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def money_text(col) -> Column:
    """The money text with every '$' and ',' removed."""
    return F.translate(as_column(col), "$,", "")


def money_is_invalid(col) -> Column:
    """True when a non-NULL money text does not read as a plain decimal."""
    text = money_text(col)
    return as_column(col).isNotNull() & ~F.coalesce(text.rlike(PLAIN_DECIMAL), F.lit(False))


def clean_money(col, precision: int = 18, scale: int = 2) -> Column:
    """Money text such as '$1,234.50' or '-$12.99' as an exact decimal.

    Every '$' and ',' is removed; what remains must be an optional minus and a plain
    decimal number. NULL and anything else (``N/A``, ``12..50``, ``USD 19.99``) give NULL.
    """
    text = money_text(col)
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast(f"decimal({precision},{scale})"))


def parse_iso_date(col) -> Column:
    """A yyyy-MM-dd text as a date; NULL for other formats and impossible dates."""
    text = as_column(col)
    return F.when(text.rlike(ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def date_is_invalid(col) -> Column:
    """True when a non-NULL date text is not a valid yyyy-MM-dd date."""
    return as_column(col).isNotNull() & parse_iso_date(col).isNull()


def utc_day(col) -> Column:
    """The UTC calendar day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(as_column(col)) / 86400).cast("int"))


def in_year(date_text, year: int) -> Column:
    """Rows whose yyyy-MM-dd text is a valid date in ``year``.

    The string range comes first: it reaches the Parquet scan as a pushed filter, so
    row groups of other years are skipped; the parse then drops impossible dates.
    """
    text = as_column(date_text)
    parsed = parse_iso_date(text)
    return (
        (text >= F.lit(f"{year:04d}-01-01"))
        & (text < F.lit(f"{year + 1:04d}-01-01"))
        & parsed.isNotNull()
        & (F.year(parsed) == F.lit(year))
    )


def whole_number(col) -> Column:
    """A trimmed text of an optional sign and ASCII digits, optionally '.' and zeros.

    '25', ' 25', '+25', '25.0' and '-3' read; '25.5', '1e2', 'twenty-five' and
    digits of other scripts give NULL.
    """
    text = F.regexp_replace(as_column(col), rf"^{WHITESPACE}+|{WHITESPACE}+\z", "")
    digits = F.regexp_extract(text, r"^([+-]?[0-9]+)(\.0*)?\z", 1)
    return F.when(text.rlike(r"^[+-]?[0-9]+(\.0*)?\z"), digits.try_cast("bigint"))
