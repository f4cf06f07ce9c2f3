"""Sales trends over ``shop_orders``: months per city, returning customers, products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.cleaning import parse_iso_date
from quarry.operators import baskets as B
from quarry.operators.aggregates import MONEY_TOTAL
from quarry.plans.storage import clean_sales
from quarry.session import work_dir
from quarry.operators.validation import route
from quarry.operators.windows import order_positions
from quarry.plans import storage
from quarry.sources.tables import read_table, stored


def sales_by_city_year_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales total per city, over the rows that the sales load accepts."""
    stored = read_table(spark, root, "shop_orders")
    rows = stored.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in ("city", "price_each", "sales", "order_date")])
    accepted = clean_sales(rows).where((F.size("errors") == 0) & F.col("order_day").isNotNull())
    month = [F.year("order_day").alias("year"), F.month("order_day").alias("month")]
    return accepted.groupBy("city", *month).agg(F.sum("sales_amount").cast(MONEY_TOTAL).alias("total_sales"))


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many of the customers won in each month order again in each later month."""
    orders = read_table(spark, root, "shop_orders").select("customer_id", parse_iso_date("order_date").alias("day"))
    return B.cohort_retention(orders, "customer_id", "day")


def product_pair_orders(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products that orders hold together, with their lift over chance.

    The sets of products are written first, as three counts read them.
    """
    path = work_dir(spark, "baskets")
    B.baskets(read_table(spark, root, "shop_orders"), "order_id", "product").write.parquet(path)
    return B.pair_lift(spark.read.parquet(path))


def customer_rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's latest order, number of orders and total sales, and scores from 1 to 5 for all three.

    A score tells how many fifths of the customers have a smaller value, so equal values score the same.
    """
    lines, _ = route(storage.stored_sales(spark, root))
    known = lines.where(F.col("customer_id").isNotNull() & F.col("order_day").isNotNull())
    customers = stored(
        known.groupBy("customer_id").agg(
            F.max("order_day").alias("last_order"), F.count_distinct("order_id").alias("orders"), F.coalesce(F.sum("sales_amount"), F.lit(0)).alias("total_sales")
        ),
        "customers",
    )
    scored = customers
    for value, name in (("last_order", "recency_score"), ("orders", "frequency_score"), ("total_sales", "monetary_score")):
        placed = order_positions(scored, value, descending=False, prefix="_")
        scored = placed.select(*scored.columns, (1 + F.floor(5 * (F.col("_rank") - 1) / F.col("_n_rows"))).cast("int").alias(name))
    return scored.withColumn("total_sales", F.col("total_sales").cast("decimal(38,2)"))


SALES_BY_CITY_YEAR_MONTH_SQL = """
WITH t AS (
  SELECT nullif(city, '') AS city, translate(nullif(price_each, ''), '$,', '') AS price,
         translate(nullif(sales, ''), '$,', '') AS amount, nullif(order_date, '') AS day_text
  FROM shop_orders),
d AS (
  SELECT city, amount, CASE WHEN regexp_full_match(day_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(day_text AS DATE) END AS day
  FROM t
  WHERE (price IS NULL OR regexp_full_match(price, '-?[0-9]+([.][0-9]+)?'))
    AND (amount IS NULL OR regexp_full_match(amount, '-?[0-9]+([.][0-9]+)?')))
SELECT city, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month,
       CAST(SUM(CAST(amount AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS total_sales
FROM d WHERE day IS NOT NULL GROUP BY ALL"""
CUSTOMER_COHORT_RETENTION_SQL = """
WITH m AS (
  SELECT DISTINCT customer_id, date_trunc('month', TRY_CAST(order_date AS DATE))::DATE AS month FROM shop_orders
  WHERE customer_id IS NOT NULL AND regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(order_date AS DATE) IS NOT NULL),
f AS (SELECT customer_id, min(month) AS cohort_month FROM m GROUP BY customer_id),
s AS (SELECT cohort_month, COUNT(*) AS size FROM f GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_later, COUNT(*) AS customers,
       COUNT(*) / any_value(size)::DOUBLE AS retention
FROM m JOIN f USING (customer_id) JOIN s USING (cohort_month) GROUP BY cohort_month, month"""
PRODUCT_PAIR_ORDERS_SQL = """
WITH l AS (SELECT DISTINCT order_id, product FROM shop_orders WHERE order_id IS NOT NULL AND product IS NOT NULL),
c AS (SELECT product, COUNT(*) AS n FROM l GROUP BY product),
p AS (SELECT a.product AS product_a, b.product AS product_b, COUNT(*) AS n
      FROM l a JOIN l b ON a.order_id = b.order_id AND a.product < b.product GROUP BY ALL)
SELECT product_a, product_b, p.n AS orders_together, ca.n AS orders_a, cb.n AS orders_b,
       p.n::DOUBLE * (SELECT COUNT(DISTINCT order_id) FROM l) / (ca.n::DOUBLE * cb.n) AS lift
FROM p JOIN c ca ON ca.product = product_a JOIN c cb ON cb.product = product_b"""
CUSTOMER_RFM_SCORES_SQL = r"""
WITH c AS (SELECT *, replace(replace(price_each, '$', ''), ',', '') AS p, replace(replace(sales, '$', ''), ',', '') AS s FROM shop_orders),
good AS (SELECT customer_id, order_id, TRY_CAST(order_date AS DATE) AS d, CASE WHEN s <> '' THEN CAST(s AS DECIMAL(18, 2)) END AS s FROM c
  WHERE (COALESCE(price_each, '') = '' OR regexp_full_match(p, '-?[0-9]+(\.[0-9]+)?')) AND (COALESCE(sales, '') = '' OR regexp_full_match(s, '-?[0-9]+(\.[0-9]+)?'))
    AND regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(order_date AS DATE) IS NOT NULL AND customer_id IS NOT NULL),
k AS (SELECT customer_id, MAX(d) AS last_order, COUNT(DISTINCT order_id) AS orders, COALESCE(SUM(s), 0) AS total_sales FROM good GROUP BY customer_id)
SELECT customer_id, last_order, orders, total_sales,
  CAST(1 + 5 * (RANK() OVER (ORDER BY last_order) - 1) // COUNT(*) OVER () AS INTEGER) AS recency_score,
  CAST(1 + 5 * (RANK() OVER (ORDER BY orders) - 1) // COUNT(*) OVER () AS INTEGER) AS frequency_score,
  CAST(1 + 5 * (RANK() OVER (ORDER BY total_sales) - 1) // COUNT(*) OVER () AS INTEGER) AS monetary_score
FROM k"""
