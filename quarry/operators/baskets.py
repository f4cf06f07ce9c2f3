"""What customers buy together, and whether they come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def baskets(lines: DataFrame, order: str, product: str) -> DataFrame:
    """The distinct sets of products that orders hold, as sorted lists, with the number of orders.

    Orders with the same products become one row, so that pairs are formed once for all of them.
    """
    held = lines.where(F.col(order).isNotNull() & F.col(product).isNotNull())
    per_order = held.groupBy(order).agg(F.array_sort(F.collect_set(product)).alias("products"))
    return per_order.groupBy("products").agg(F.count(F.lit(1)).alias("orders"))


def pair_lift(sets: DataFrame) -> DataFrame:
    """Every pair of products that stands in a set of :func:`baskets`, and how far it exceeds chance.

    ``lift`` is 1 for products bought independently of each other.
    """
    single = sets.select(F.explode("products").alias("product"), "orders").groupBy("product").agg(F.sum("orders").alias("orders"))
    firsts = sets.select(F.posexplode("products").alias("i", "product_a"), "products", "orders")
    later = F.slice("products", F.col("i") + 2, F.size("products"))
    pairs = firsts.select("product_a", F.explode(later).alias("product_b"), "orders")
    together = pairs.groupBy("product_a", "product_b").agg(F.sum("orders").alias("orders_together"))
    a, b = (single.select(F.col("product").alias(f"product_{s}"), F.col("orders").alias(f"orders_{s}")) for s in "ab")
    total = sets.agg(F.sum("orders").alias("n"))
    lift = F.col("orders_together").cast("double") * F.col("n") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return (
        together.join(a, "product_a")
        .join(b, "product_b")
        .crossJoin(F.broadcast(total))
        .select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
    )


def cohort_retention(activity: DataFrame, who: str, day: str) -> DataFrame:
    """Per first month of activity, how many of those starting then are active in each later month.

    Rows without a person or a day don't count. The window over a person holds one row per month.
    """
    months = activity.select(who, F.trunc(day, "month").alias("month")).where(F.col(who).isNotNull() & F.col("month").isNotNull()).distinct()
    since = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy(who)))
    later = F.months_between("month", "cohort_month").cast("int")
    counted = since.groupBy("cohort_month", later.alias("months_later")).agg(F.count(F.lit(1)).alias("customers"))
    all_of_cohort = F.max("customers").over(Window.partitionBy("cohort_month"))
    return counted.withColumn("retention", F.col("customers") / all_of_cohort)
