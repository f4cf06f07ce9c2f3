"""Sales reports over the ``shop_orders`` table.

Each job reads ``shop_orders`` from the given folder and applies one operator from
:mod:`quarry.operators.sales`. The ``*_SQL`` constants state the same results in plain
SQL over a table named ``shop_orders``; the tests run them on DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.cleaning import clean_money
from quarry.operators import sales as ops
from quarry.operators.aggregates import distinct_values, group_count, row_count, top_k
from quarry.sources.tables import read_table

REPORT_YEAR = 2019
ALLOWED_CITIES = ("Port Veyra", "Sunmere", "São Verde")
CATEGORY_FLOOR = "Laptops"


def shop_orders(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shop_orders")


def sales_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Total sales amount per city."""
    return ops.sales_by(shop_orders(spark, root), "city")


def sales_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Total sales amount per product category as stored."""
    return ops.sales_by(shop_orders(spark, root), "product_category")


def sales_by_time_of_day(spark: SparkSession, root: str) -> DataFrame:
    """Total sales amount per stored day-part label."""
    return ops.sales_by(shop_orders(spark, root), "time_of_day")


def sales_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Total sales amount per stored hour of day."""
    return ops.sales_by(shop_orders(spark, root), "hour")


def orders_per_city(spark: SparkSession, root: str) -> DataFrame:
    """Rows carrying an order id, per city (rows, not distinct orders)."""
    return group_count(shop_orders(spark, root), "city", "number_of_orders", counted="order_id")


def rows_per_category(spark: SparkSession, root: str) -> DataFrame:
    """Row count per product category."""
    return group_count(shop_orders(spark, root), "product_category", "count")


def category_sales_in_year(spark: SparkSession, root: str, year: int = REPORT_YEAR) -> DataFrame:
    """Total sales per category within one calendar year."""
    return ops.sales_by(ops.filter_year(shop_orders(spark, root), "order_date", year), "product_category")


def overall_sales_in_year(spark: SparkSession, root: str, year: int = REPORT_YEAR) -> DataFrame:
    """Total sales over one calendar year; one row, NULL when nothing counts."""
    rows = ops.filter_year(shop_orders(spark, root), "order_date", year)
    return rows.agg(F.sum(clean_money("sales")).cast("decimal(38,2)").alias("overall_sales"))


def category_share_of_year(spark: SparkSession, root: str, year: int = REPORT_YEAR) -> DataFrame:
    """Each category's total in one year and its percentage of the year's total."""
    return ops.category_contribution(shop_orders(spark, root), year)


def mean_of_category_means(spark: SparkSession, root: str) -> DataFrame:
    """Unweighted mean of each category's mean sale amount."""
    return ops.mean_of_category_means(shop_orders(spark, root))


def top_category_total(spark: SparkSession, root: str) -> DataFrame:
    """Total sales of the rows in the best-selling category."""
    return ops.top_category_total(shop_orders(spark, root))


def products_above_avg_price(spark: SparkSession, root: str) -> DataFrame:
    """Product of each row priced above the mean unit price; duplicates stay."""
    return ops.products_above_avg_price(shop_orders(spark, root))


def products_below_category_min(spark: SparkSession, root: str, category: str = CATEGORY_FLOOR) -> DataFrame:
    """Product of each row priced below one category's cheapest unit price."""
    return ops.products_below_category_min(shop_orders(spark, root), category)


def above_avg_customer_rows(spark: SparkSession, root: str) -> DataFrame:
    """All rows of customers ordering more than the mean customer quantity."""
    return ops.above_avg_customer_rows(shop_orders(spark, root))


def peak_hour(spark: SparkSession, root: str) -> DataFrame:
    """The hour with the highest total sales."""
    return ops.top_groups(shop_orders(spark, root), "hour", 1)


def second_best_hour(spark: SparkSession, root: str) -> DataFrame:
    """The second row of the hours ranked by total sales."""
    return ops.top_groups(shop_orders(spark, root), "hour", 1, offset=1)


def top_three_categories(spark: SparkSession, root: str) -> DataFrame:
    """The three best-selling categories with their totals."""
    return ops.top_groups(shop_orders(spark, root), "product_category", 3, "total_revenue")


def top_three_categories_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Combined sales of the three best-selling categories."""
    return ops.top_categories_revenue(shop_orders(spark, root), 3)


def widest_price_range(spark: SparkSession, root: str) -> DataFrame:
    """The category with the widest unit-price spread."""
    return ops.widest_price_range(shop_orders(spark, root))


def lowest_category(spark: SparkSession, root: str) -> DataFrame:
    """Name of the worst-selling category."""
    totals, order = ops.ranked_totals(shop_orders(spark, root), "product_category", "total", descending=False)
    return top_k(totals, order, 1).select("product_category")


def top_category(spark: SparkSession, root: str) -> DataFrame:
    """Name of the best-selling category."""
    totals, order = ops.ranked_totals(shop_orders(spark, root), "product_category", "total")
    return top_k(totals, order, 1).select("product_category")


def sales_city_allow_list(spark: SparkSession, root: str, cities=ALLOWED_CITIES) -> DataFrame:
    """Rows whose city is in the allow-list, unchanged."""
    return ops.filter_values(shop_orders(spark, root), "city", cities)


def distinct_time_of_day(spark: SparkSession, root: str) -> DataFrame:
    """Distinct stored day-part labels."""
    return distinct_values(shop_orders(spark, root), "time_of_day")


def sales_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of rows in the sales table."""
    return row_count(shop_orders(spark, root))


def sales_preview(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The first ten rows by order id, then every other column, NULLs last."""
    order = [F.col(c).asc_nulls_last() for c in ["order_id"] + [c for c in ops.SALES_COLUMNS if c != "order_id"]]
    return ops.preview(shop_orders(spark, root), n, order)


def sales_exact_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct sales row with its number of copies."""
    return ops.exact_dedup(shop_orders(spark, root).select(*ops.SALES_COLUMNS))


def city_category_rank(spark: SparkSession, root: str) -> DataFrame:
    """Category totals ranked within each city."""
    return ops.city_category_rank(shop_orders(spark, root))


def hourly_running_sales(spark: SparkSession, root: str) -> DataFrame:
    """Hourly totals with a running total through the day."""
    return ops.hourly_running_sales(shop_orders(spark, root))


def customers_either_year(spark: SparkSession, root: str, first: int = 2019, second: int = 2020) -> DataFrame:
    """Customers who ordered in either year."""
    return ops.customers_by_years(shop_orders(spark, root), first, second, both=False)


def customers_both_years(spark: SparkSession, root: str, first: int = 2019, second: int = 2020) -> DataFrame:
    """Customers who ordered in both years."""
    return ops.customers_by_years(shop_orders(spark, root), first, second, both=True)


def order_id_parity(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct order id labelled even or odd."""
    from quarry.operators.columns import label_parity

    ids = shop_orders(spark, root).select("order_id").where(F.col("order_id").isNotNull()).distinct()
    return label_parity(ids, "order_id")


def product_text_reshape(spark: SparkSession, root: str) -> DataFrame:
    """Head, last character, reversal, doubling and stripping of each distinct product name."""
    names = shop_orders(spark, root).select("product").where(F.col("product").isNotNull()).distinct()
    from quarry.operators.columns import reshape_text

    return names.select(
        "product",
        reshape_text("product", "head", 5).alias("head"),
        reshape_text("product", "last").alias("last_char"),
        reshape_text("product", "reverse").alias("reversed"),
        reshape_text("product", "repeat", 2, "-").alias("doubled"),
        reshape_text("product", "strip").alias("stripped"),
    )


def sale_line_arithmetic(spark: SparkSession, root: str) -> DataFrame:
    """Each line's amount checked against quantity times unit price."""
    from quarry.operators.columns import derive_line_arithmetic

    return derive_line_arithmetic(shop_orders(spark, root))


# ---- the same results as SQL, for DuckDB over a table named shop_orders ----

_CLEAN = r"""
cleaned AS (
  SELECT *,
    CASE WHEN regexp_full_match(replace(replace(sales, '$', ''), ',', ''), '-?[0-9]+(\.[0-9]+)?')
         THEN TRY_CAST(replace(replace(sales, '$', ''), ',', '') AS DECIMAL(18,2)) END AS amount,
    CASE WHEN regexp_full_match(replace(replace(price_each, '$', ''), ',', ''), '-?[0-9]+(\.[0-9]+)?')
         THEN TRY_CAST(replace(replace(price_each, '$', ''), ',', '') AS DECIMAL(18,2)) END AS price,
    CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN TRY_CAST(TRY_STRPTIME(order_date, '%Y-%m-%d') AS DATE) END AS order_day
  FROM shop_orders
)"""

SALES_BY_CITY_SQL = f"WITH {_CLEAN} SELECT city, CAST(SUM(amount) AS DECIMAL(38,2)) AS total_sales FROM cleaned GROUP BY city"
SALES_BY_CATEGORY_SQL = (
    f"WITH {_CLEAN} SELECT product_category, CAST(SUM(amount) AS DECIMAL(38,2)) AS total_sales "
    "FROM cleaned GROUP BY product_category"
)
SALES_BY_TIME_OF_DAY_SQL = (
    f"WITH {_CLEAN} SELECT time_of_day, CAST(SUM(amount) AS DECIMAL(38,2)) AS total_sales FROM cleaned GROUP BY time_of_day"
)
SALES_BY_HOUR_SQL = f"WITH {_CLEAN} SELECT hour, CAST(SUM(amount) AS DECIMAL(38,2)) AS total_sales FROM cleaned GROUP BY hour"
ORDERS_PER_CITY_SQL = "SELECT city, COUNT(order_id) AS number_of_orders FROM shop_orders GROUP BY city"
ROWS_PER_CATEGORY_SQL = 'SELECT product_category, COUNT(*) AS "count" FROM shop_orders GROUP BY product_category'
CATEGORY_SALES_IN_YEAR_SQL = (
    f"WITH {_CLEAN} SELECT product_category, CAST(SUM(amount) AS DECIMAL(38,2)) AS total_sales FROM cleaned "
    f"WHERE year(order_day) = {REPORT_YEAR} GROUP BY product_category"
)
OVERALL_SALES_IN_YEAR_SQL = (
    f"WITH {_CLEAN} SELECT CAST(SUM(amount) AS DECIMAL(38,2)) AS overall_sales FROM cleaned "
    f"WHERE year(order_day) = {REPORT_YEAR}"
)
CATEGORY_SHARE_OF_YEAR_SQL = f"""
WITH {_CLEAN},
totals AS (SELECT product_category, SUM(amount) AS category_total FROM cleaned
           WHERE year(order_day) = {REPORT_YEAR} GROUP BY product_category),
grand AS (SELECT SUM(category_total) AS year_total FROM totals)
SELECT product_category, CAST(category_total AS DECIMAL(38,2)) AS category_total,
       CAST(ROUND(CAST(category_total AS DECIMAL(38,10)) * 100 / NULLIF(year_total, 0), 2) AS DECIMAL(38,2))
         AS percentage_contribution
FROM totals, grand"""
MEAN_OF_CATEGORY_MEANS_SQL = f"""
WITH {_CLEAN},
means AS (SELECT product_category, AVG(CAST(amount AS DECIMAL(38,10))) AS m FROM cleaned GROUP BY product_category)
SELECT CAST(ROUND(AVG(m), 2) AS DECIMAL(38,2)) AS avg_category_sales FROM means"""
TOP_CATEGORY_TOTAL_SQL = f"""
WITH {_CLEAN},
totals AS (SELECT product_category, SUM(amount) AS total FROM cleaned GROUP BY product_category),
best AS (SELECT * FROM totals ORDER BY total DESC NULLS FIRST, product_category ASC NULLS FIRST LIMIT 1)
SELECT CAST((SELECT CASE WHEN product_category IS NOT NULL THEN total END FROM best) AS DECIMAL(38,2))
  AS top_category_sales"""
PRODUCTS_ABOVE_AVG_PRICE_SQL = f"""
WITH {_CLEAN}
SELECT product FROM cleaned
WHERE CAST(price AS DECIMAL(38,2)) * (SELECT COUNT(price) FROM cleaned) > (SELECT SUM(price) FROM cleaned)"""
PRODUCTS_BELOW_CATEGORY_MIN_SQL = f"""
WITH {_CLEAN}
SELECT product FROM cleaned
WHERE price < (SELECT MIN(price) FROM cleaned WHERE product_category = '{CATEGORY_FLOOR}')"""
ABOVE_AVG_CUSTOMER_ROWS_SQL = """
WITH totals AS (SELECT customer_id, SUM(quantity_ordered) AS total FROM shop_orders GROUP BY customer_id)
SELECT * FROM shop_orders WHERE customer_id IN (
  SELECT customer_id FROM totals
  WHERE customer_id IS NOT NULL
    AND CAST(total AS DECIMAL(38,0)) * (SELECT COUNT(total) FROM totals) > (SELECT SUM(total) FROM totals))"""
_HOURS = f"WITH {_CLEAN}, totals AS (SELECT hour, CAST(SUM(amount) AS DECIMAL(38,2)) AS total_sales FROM cleaned GROUP BY hour)"
PEAK_HOUR_SQL = f"{_HOURS} SELECT * FROM totals ORDER BY total_sales DESC NULLS FIRST, hour ASC NULLS LAST LIMIT 1"
SECOND_BEST_HOUR_SQL = (
    f"{_HOURS} SELECT * FROM totals ORDER BY total_sales DESC NULLS FIRST, hour ASC NULLS LAST LIMIT 1 OFFSET 1"
)
_CATS = (
    f"WITH {_CLEAN}, totals AS (SELECT product_category, CAST(SUM(amount) AS DECIMAL(38,2)) AS total "
    "FROM cleaned GROUP BY product_category)"
)
TOP_THREE_CATEGORIES_SQL = (
    f"{_CATS} SELECT product_category, total AS total_revenue FROM totals "
    "ORDER BY total DESC NULLS FIRST, product_category ASC NULLS LAST LIMIT 3"
)
TOP_THREE_CATEGORIES_REVENUE_SQL = (
    f"{_CATS} SELECT CAST(SUM(total) AS DECIMAL(38,2)) AS top_3_revenue FROM (SELECT total FROM totals "
    "ORDER BY total DESC NULLS FIRST, product_category ASC NULLS LAST LIMIT 3)"
)
LOWEST_CATEGORY_SQL = (
    f"{_CATS} SELECT product_category FROM totals ORDER BY total ASC NULLS LAST, product_category ASC NULLS LAST LIMIT 1"
)
TOP_CATEGORY_SQL = (
    f"{_CATS} SELECT product_category FROM totals ORDER BY total DESC NULLS FIRST, product_category ASC NULLS LAST LIMIT 1"
)
WIDEST_PRICE_RANGE_SQL = f"""
WITH {_CLEAN}
SELECT product_category, CAST(MAX(price) - MIN(price) AS DECIMAL(18,2)) AS price_range FROM cleaned
GROUP BY product_category ORDER BY price_range DESC NULLS FIRST, product_category ASC NULLS LAST LIMIT 1"""
SALES_CITY_ALLOW_LIST_SQL = "SELECT * FROM shop_orders WHERE city IN ('Port Veyra', 'Sunmere', 'São Verde')"
DISTINCT_TIME_OF_DAY_SQL = "SELECT DISTINCT time_of_day FROM shop_orders"
SALES_ROW_COUNT_SQL = "SELECT COUNT(*) AS row_count FROM shop_orders"
SALES_EXACT_DEDUP_SQL = """
SELECT customer_id, order_id, product_category, product, quantity_ordered, price_each, order_date,
       purchase_address, sales, city, hour, time_of_day, COUNT(*) AS copies
FROM shop_orders GROUP BY ALL"""
CITY_CATEGORY_RANK_SQL = f"""
WITH {_CLEAN}, totals AS (SELECT city, product_category, CAST(SUM(amount) AS DECIMAL(38,2)) AS total_sales
                          FROM cleaned GROUP BY city, product_category)
SELECT *, CAST(RANK() OVER (PARTITION BY city ORDER BY total_sales DESC NULLS FIRST) AS INTEGER) AS rank
FROM totals"""
HOURLY_RUNNING_SALES_SQL = f"""
{_HOURS}
SELECT hour, total_sales,
       CAST(SUM(total_sales) OVER (ORDER BY hour ASC NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(38,2)) AS running_total
FROM totals"""
_YEAR_CUSTOMERS = f"WITH {_CLEAN}, y AS (SELECT DISTINCT customer_id, year(order_day) AS yr FROM cleaned " \
    "WHERE customer_id IS NOT NULL AND year(order_day) IN (2019, 2020))"
CUSTOMERS_EITHER_YEAR_SQL = f"{_YEAR_CUSTOMERS} SELECT DISTINCT customer_id FROM y"
CUSTOMERS_BOTH_YEARS_SQL = f"{_YEAR_CUSTOMERS} SELECT customer_id FROM y GROUP BY customer_id HAVING COUNT(*) = 2"
ORDER_ID_PARITY_SQL = """
SELECT DISTINCT order_id, CASE WHEN ((order_id % 2) + 2) % 2 = 0 THEN 'even' ELSE 'odd' END AS parity
FROM shop_orders WHERE order_id IS NOT NULL"""
SALE_LINE_ARITHMETIC_SQL = f"""
WITH {_CLEAN}
SELECT order_id, product, quantity_ordered, price AS price_amount, amount AS sales_amount,
  CAST(quantity_ordered * price AS DECIMAL(38,2)) AS expected,
  CAST(amount - quantity_ordered * price AS DECIMAL(38,2)) AS difference,
  CAST(ROUND(CAST(amount AS DECIMAL(38,10)) / NULLIF(quantity_ordered, 0), 2) AS DECIMAL(38,2)) AS unit_from_sales,
  CASE WHEN quantity_ordered BETWEEN 0 AND 20 THEN CAST(factorial(quantity_ordered) AS BIGINT) END AS quantity_factorial
FROM cleaned"""
