"""Retail sales reports over order lines whose money columns are text.

Each report cleans the money it needs with :func:`quarry.functions.cleaning.clean_money`
inside the same projection, so one scan reads only the columns involved and the cleaning
stays in generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.cleaning import clean_money, in_year
from quarry.operators.aggregates import MONEY_TOTAL, group_total, one_row, top_k

SALES_COLUMNS = [
    "customer_id", "order_id", "product_category", "product", "quantity_ordered",
    "price_each", "order_date", "purchase_address", "sales", "city", "hour", "time_of_day",
]


def sales_by(df: DataFrame, by: str | Sequence[str], name: str = "total_sales") -> DataFrame:
    """Total cleaned sales amount per group; NULL when every amount is unusable."""
    keys = [by] if isinstance(by, str) else list(by)
    return group_total(df.select(*keys, clean_money("sales").alias("amount")), keys, "amount", name)


def filter_year(df: DataFrame, date_col: str, year: int) -> DataFrame:
    """Rows whose yyyy-MM-dd text column is a valid date in ``year``."""
    return df.where(in_year(date_col, year))


def filter_values(df: DataFrame, col: str, allowed: Sequence) -> DataFrame:
    """Rows whose ``col`` equals one of ``allowed`` exactly; NULL never matches."""
    return df.where(F.col(col).isin(list(allowed)))


def category_contribution(df: DataFrame, year: int) -> DataFrame:
    """Each category's total in ``year`` and its percentage of the year's total.

    The rows are scanned and aggregated once. The year's total is summed over the
    per-category totals, a table with one row per category, so the window that
    spreads it to every category row runs over that small table only.
    """
    totals = sales_by(filter_year(df, "order_date", year), "product_category", "category_total")
    year_total = F.sum("category_total").over(Window.partitionBy())
    cents = totals.select(
        "*", (F.col("category_total") * 100).cast("decimal(27,0)").alias("part"), (year_total * 100).cast("decimal(27,0)").alias("whole")
    )
    # Hundredths of a percent, rounded half up once: the quotient is exact until then.
    share = F.expr("sign(part) * sign(whole) * ((abs(part) * 20000 + abs(whole)) div nullif(2 * abs(whole), 0))")
    return cents.select(
        "product_category",
        "category_total",
        (share.cast("decimal(27,0)") / 100).cast(MONEY_TOTAL).alias("percentage_contribution"),
    )


def ranked_totals(df: DataFrame, by: str, name: str, descending: bool = True, key_nulls_first: bool = False):
    """Group totals with the total ordering used by the best/worst reports."""
    totals = sales_by(df, by, name)
    total = F.col(name).desc_nulls_first() if descending else F.col(name).asc_nulls_last()
    key = F.col(by).asc_nulls_first() if key_nulls_first else F.col(by).asc_nulls_last()
    return totals, [total, key]


def top_groups(df: DataFrame, by: str, k: int, name: str = "total_sales", offset: int = 0) -> DataFrame:
    """Groups ``offset + 1`` to ``offset + k`` by total, highest first (NULL totals first)."""
    totals, order = ranked_totals(df, by, name)
    return top_k(totals, order, k, offset)


def top_category_total(df: DataFrame) -> DataFrame:
    """Total of the rows whose category is the best-selling one; always one row.

    The best category's group total is exactly that sum, so no second scan is needed.
    """
    totals, order = ranked_totals(df, "product_category", "total", key_nulls_first=True)
    best = top_k(totals, order, 1)
    value = F.when(F.col("product_category").isNotNull(), F.col("total"))
    return one_row(best).select(value.cast(MONEY_TOTAL).alias("top_category_sales"))


def top_categories_revenue(df: DataFrame, k: int = 3) -> DataFrame:
    """Combined total of the ``k`` best-selling categories; always one row."""
    best = top_groups(df, "product_category", k, "total_revenue")
    return best.agg(F.sum("total_revenue").cast(MONEY_TOTAL).alias(f"top_{k}_revenue"))


def widest_price_range(df: DataFrame) -> DataFrame:
    """The category whose unit prices spread the most, with ``price_range``."""
    prices = df.select("product_category", clean_money("price_each").alias("price"))
    ranges = prices.groupBy("product_category").agg(
        (F.max("price") - F.min("price")).cast("decimal(18,2)").alias("price_range")
    )
    order = [F.col("price_range").desc_nulls_first(), F.col("product_category").asc_nulls_last()]
    return top_k(ranges, order, 1)


def products_above_avg_price(df: DataFrame) -> DataFrame:
    """``product`` of every row priced strictly above the exact mean unit price.

    ``price > sum / n`` is tested as ``price * n > sum`` so no rounded mean is involved;
    the one-row aggregate is broadcast.
    """
    priced = df.select("product", clean_money("price_each").alias("price"))
    stats = priced.agg(F.sum("price").alias("price_sum"), F.count("price").alias("price_n"))
    above = F.col("price").cast("decimal(38,2)") * F.col("price_n") > F.col("price_sum")
    return priced.crossJoin(F.broadcast(stats)).where(above).select("product")


def products_below_category_min(df: DataFrame, category: str) -> DataFrame:
    """``product`` of every row priced strictly below ``category``'s cheapest unit price."""
    priced = df.select("product", "product_category", clean_money("price_each").alias("price"))
    floor = priced.where(F.col("product_category") == F.lit(category)).agg(F.min("price").alias("floor"))
    return priced.crossJoin(F.broadcast(floor)).where(F.col("price") < F.col("floor")).select("product")


def above_avg_customer_rows(df: DataFrame) -> DataFrame:
    """All rows of customers whose total quantity exceeds the mean customer total.

    Totals are aggregated per customer (a partial aggregate per task absorbs a hot
    customer), compared with the mean exactly (``total * n > sum``), and the qualifying
    ids select the original rows through a left-semi join. Adaptive execution splits a
    skewed customer partition of the semi join.
    """
    totals = df.groupBy("customer_id").agg(F.sum("quantity_ordered").alias("total"))
    stats = totals.agg(F.sum("total").alias("sum_total"), F.count("total").alias("n_total"))
    exact = F.col("total").cast("decimal(38,0)") * F.col("n_total") > F.col("sum_total")
    chosen = totals.crossJoin(F.broadcast(stats)).where(exact & F.col("customer_id").isNotNull())
    return df.join(chosen.select("customer_id"), "customer_id", "left_semi").select(*SALES_COLUMNS)


def mean_of_category_means(df: DataFrame) -> DataFrame:
    """Unweighted mean of the per-category mean sale amount, rounded to cents."""
    amounts = df.select("product_category", clean_money("sales").alias("amount"))
    # These types leave 15 places after the point, so the mean is rounded only at the end.
    mean = F.sum("amount").cast("decimal(20,2)") / F.count("amount").cast("decimal(12,0)")
    means = amounts.where("amount is not null").groupBy("product_category").agg(mean.alias("mean_amount"))
    overall = F.try_divide(F.sum("mean_amount"), F.count("mean_amount").cast("decimal(5,0)"))
    return means.agg(F.round(overall, 2).cast(MONEY_TOTAL).alias("avg_category_sales"))


def hourly_running_sales(df: DataFrame) -> DataFrame:
    """Total per stored hour and the running total through the day (NULL hour last).

    The window runs over the aggregated hours, at most one row per distinct hour value.
    """
    totals = sales_by(df, "hour", "total_sales")
    w = Window.orderBy(F.col("hour").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = F.sum("total_sales").over(w).cast(MONEY_TOTAL)
    return totals.select("hour", "total_sales", running.alias("running_total"))


def city_category_rank(df: DataFrame) -> DataFrame:
    """Each (city, category) total ranked within its city, highest first, NULL totals first."""
    totals = sales_by(df, ["city", "product_category"], "total_sales")
    w = Window.partitionBy("city").orderBy(F.col("total_sales").desc_nulls_first())
    return totals.withColumn("rank", F.rank().over(w).cast("int"))


def exact_dedup(df: DataFrame, cols: Sequence[str] | None = None, name: str = "copies") -> DataFrame:
    """One row per distinct combination of ``cols`` (all by default) with its copy count.

    Most rows have no copy, so tasks that read the table would hold all their rows to combine few.
    Equal rows are therefore brought together first, and each task counts a small share of them.
    """
    keys = list(cols) if cols else df.columns
    return df.repartition(*keys).groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def preview(df: DataFrame, n: int, order: Sequence) -> DataFrame:
    """The first ``n`` rows in a total ``order``."""
    return top_k(df, list(order), n)


def customers_by_years(df: DataFrame, first: int, second: int, both: bool) -> DataFrame:
    """Distinct customers with a valid order date in ``first`` or (``both``) and ``second``.

    One scan labels each row with its year; a per-customer aggregate then gives the union
    (any year) or the intersection (both years) of the two customer sets. The range of dates
    around both years reaches the scan.
    """
    around = F.col("order_date").between(f"{min(first, second):04d}-01-01", f"{max(first, second):04d}-12-31")
    dated = df.where(F.col("customer_id").isNotNull() & around).select(
        "customer_id",
        F.when(in_year("order_date", first), F.lit(1)).when(in_year("order_date", second), F.lit(2)).alias("y"),
    ).where(F.col("y").isNotNull())
    per = dated.groupBy("customer_id").agg(F.countDistinct("y").alias("years"))
    wanted = per.where(F.col("years") == 2) if both else per
    return wanted.select("customer_id")
