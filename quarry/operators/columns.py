"""Row-wise labels and derived numbers built from chained ``when`` expressions.

These add columns only, never trigger an action, and therefore also accept a
streaming DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.cleaning import clean_money
from quarry.functions.columns import as_column

# Age bands: inclusive upper bounds of child, teenager and adult; above is senior citizen.
AGE_BANDS = (("child", 12), ("teenager", 19), ("adult", 45))
SENIOR = "senior citizen"
# Eligibility against the age of 18: above, exactly, below.
ELIGIBILITY = ("eligible", "just okay", "not eligible")
# Grade letters from score thresholds, first match wins.
GRADES = (("A", 90), ("B", 80), ("C", 70))


def label_parity(df: DataFrame, col: str, keep: str | None = None, name: str = "parity") -> DataFrame:
    """Label values 'even' or 'odd' by their non-negative remainder; optionally keep one class."""
    label = F.when(F.pmod(F.col(col), F.lit(2)) == 0, F.lit("even")).when(F.col(col).isNotNull(), F.lit("odd"))
    out = df.withColumn(name, label)
    return out.where(F.col(name) == F.lit(keep)) if keep else out


def label_thresholds(value, rules: Sequence[tuple[str, Column]], default=None) -> Column:
    """The label of the first rule whose condition holds; NULL input stays NULL."""
    expr = None
    for label, condition in rules:
        expr = F.when(condition, F.lit(label)) if expr is None else expr.when(condition, F.lit(label))
    if default is not None:
        expr = expr.otherwise(F.lit(default))
    return F.when(as_column(value).isNotNull(), expr)


def age_band(age) -> Column:
    """child 0-12, teenager 13-19, adult 20-45, senior citizen above; NULL when negative."""
    a = as_column(age)
    rules = [(label, (a >= 0) & (a <= upper)) for label, upper in AGE_BANDS] + [(SENIOR, a > AGE_BANDS[-1][1])]
    return label_thresholds(a, rules)


def eligibility(age, threshold: int = 18) -> Column:
    """'eligible' above the threshold, 'just okay' at it, 'not eligible' below."""
    a = as_column(age)
    above, at, below = ELIGIBILITY
    return label_thresholds(a, [(above, a > threshold), (at, a == threshold), (below, a < threshold)])


def grade(score) -> Column:
    """A, B, C from 90, 80, 70, else F."""
    s = as_column(score)
    return label_thresholds(s, [(g, s >= t) for g, t in GRADES], default="F")


def derive_line_arithmetic(df: DataFrame) -> DataFrame:
    """Amount checks per sales line: expected amount, difference, unit price from the
    amount (safe division) and the quantity's factorial (0 to 20, else NULL)."""
    q = F.col("quantity_ordered")
    price = clean_money("price_each")
    amount = clean_money("sales")
    expected = (q.cast("decimal(10,0)") * price).cast("decimal(38,2)")
    unit = F.round(F.try_divide(amount, F.when(q != 0, q).cast("decimal(10,0)")), 2)
    return df.select(
        "order_id",
        "product",
        "quantity_ordered",
        price.alias("price_amount"),
        amount.alias("sales_amount"),
        expected.alias("expected"),
        (amount - expected).cast("decimal(38,2)").alias("difference"),
        unit.cast("decimal(38,2)").alias("unit_from_sales"),
        F.when((q >= 0) & (q <= 20), F.factorial(q)).cast("bigint").alias("quantity_factorial"),
    )


def cast_columns(df: DataFrame, types: dict[str, str], strict: bool = True) -> DataFrame:
    """Cast columns to types; strict casts fail on bad input, others give NULL."""
    cast = (lambda c, t: F.col(c).cast(t)) if strict else (lambda c, t: F.col(c).try_cast(t))
    return df.withColumns({c: cast(c, t) for c, t in types.items()})


def days_since(df: DataFrame, date_col: str, as_of: str, name: str = "days_since") -> DataFrame:
    """Whole calendar days from ``date_col`` to the date ``as_of`` (yyyy-MM-dd)."""
    return df.withColumn(name, F.datediff(F.to_date(F.lit(as_of)), F.col(date_col)).cast("int"))


def normalize_case(col, mode: str) -> Column:
    """'lower', 'upper', 'title' (by letter runs) or 'swapcase' of a text column."""
    from quarry.functions.text import letter_title, swap_case

    c = as_column(col)
    forms = {"lower": F.lower, "upper": F.upper, "title": letter_title, "swapcase": swap_case}
    return forms[mode](c)


def reshape_text(col, op: str, *args) -> Column:
    """'head' (first n code points), 'last', 'reverse', 'repeat' (joined by a separator)
    or 'strip' (white space of any kind) of a text column."""
    from quarry.functions.text import strip_space

    c = as_column(col)
    if op == "head":
        return F.substring(c, 1, args[0])
    if op == "last":
        return F.substring(c, -1, 1)
    if op == "reverse":
        return F.reverse(c)
    if op == "repeat":
        times, sep = args
        return F.array_join(F.array_repeat(c, times), sep)
    if op == "strip":
        return strip_space(c)
    raise ValueError(f"unknown text operation {op}")


def format_line(template: str, *cols) -> Column:
    """Fill a ``%s`` template with text columns; NULL when any value is NULL."""
    values = [as_column(c) for c in cols]
    any_null = F.greatest(F.lit(False), *[v.isNull() for v in values])
    return F.when(~any_null, F.format_string(template, *values))
