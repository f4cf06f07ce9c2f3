"""Reports over stored API responses (``api_responses``): news headlines, quote prices,
status counts and latency percentiles."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from quarry.functions.cleaning import utc_day
from quarry.operators import json_docs as J
from quarry.operators.aggregates import top_k
from quarry.operators.columns import grade
from quarry.operators.schemas import json_errors
from quarry.operators.validation import route
from quarry.session import work_dir
from quarry.sources.tables import read_table, stored

PERCENTILES = (50, 95, 99)


def _record(**fields) -> StructType:
    """A record whose fields must all be there."""
    return StructType([StructField(name, kind, nullable=False) for name, kind in fields.items()])


#: What the body of a successful response must hold, for each API.
BODY_SCHEMAS = {
    "news": _record(
        totalResults=LongType(),
        articles=ArrayType(_record(title=StringType(), url=StringType(), source=_record(name=StringType())), containsNull=False),
    ),
    "quote": _record(
        chart=_record(
            result=ArrayType(_record(meta=_record(symbol=StringType(), currency=StringType(), regularMarketPrice=DoubleType())), containsNull=False)
        )
    ),
}


def responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "api_responses")


def headlines(df: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` article titles of each news body; a title that is not a string is NULL."""
    articles = J.get_array(J.parse("body"), "$.articles")
    first = df.select("response_id", F.posexplode(F.slice(articles, 1, n)).alias("i", "article"))
    return first.select(
        "response_id", (F.col("i") + 1).cast("int").alias("position"), J.get_string(F.col("article"), "$.title").alias("title")
    )


def news_headlines(spark: SparkSession, root: str) -> DataFrame:
    """The first five headline titles of every stored news response."""
    return headlines(responses(spark, root).where(F.col("api") == "news"))


def quote_price(status, body) -> F.Column:
    """The first chart result's market price when the call succeeded, else NULL."""
    price = J.get_number(J.parse(body), "$.chart.result[0].meta.regularMarketPrice")
    return F.when(F.col(status) == 200, price)


def quote_prices(spark: SparkSession, root: str) -> DataFrame:
    """The market price of every stored quote response, NULL when the call failed."""
    quotes = responses(spark, root).where(F.col("api") == "quote")
    return quotes.select("response_id", "symbol", quote_price("status", "body").alias("price"))


def quote_daily_bars(spark: SparkSession, root: str) -> DataFrame:
    """Opening, highest, lowest and closing price of each symbol on each UTC day."""
    quotes = responses(spark, root).where(F.col("api") == "quote")
    priced = quotes.select(
        "symbol", utc_day("requested_at").alias("day"), F.struct("requested_at", "response_id").alias("at"), quote_price("status", "body").alias("price")
    ).where(F.col("price").isNotNull())
    return priced.groupBy("symbol", "day").agg(
        F.min_by("price", "at").alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.max_by("price", "at").alias("close_price"),
        F.count("price").alias("quotes"),
    )


def api_body_validation(spark: SparkSession, root: str) -> DataFrame:
    """Each error in the bodies of successful responses, with its path.

    Responses that fit their API's record are written to an accepted table, the others with their errors to a reject table.
    """
    known = responses(spark, root).where((F.col("status") == 200) & F.col("api").isin(*BODY_SCHEMAS))
    checked = known.withColumn("errors", json_errors("body", BODY_SCHEMAS, F.col("api")))
    out = work_dir(spark, "api-bodies")
    accepted, rejected = route(checked)
    accepted.write.parquet(f"{out}/accepted")
    rejected.write.parquet(f"{out}/rejected")
    return spark.read.parquet(f"{out}/rejected").select("response_id", F.inline("errors"))


def api_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """How often each HTTP status (NULL: timeout) occurs per API."""
    return responses(spark, root).groupBy("api", "status").agg(F.count(F.lit(1)).alias("responses"))


def most_requested_symbol(spark: SparkSession, root: str) -> DataFrame:
    """The symbol with most quote responses; ties go to the symbol seen first."""
    quotes = responses(spark, root).where(F.col("api") == "quote")
    counts = quotes.groupBy("symbol").agg(F.count(F.lit(1)).alias("responses"), F.min("response_id").alias("first_id"))
    return top_k(counts, [F.col("responses").desc(), F.col("first_id").asc()], 1).select("symbol", "responses")


def api_latency_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact nearest-rank latency percentiles per API: observed values.

    ``percentile_disc`` keeps one counter per distinct latency value per API, which
    stays small because latencies are whole milliseconds in a bounded range.
    """
    cols = [
        F.expr(f"percentile_disc({p / 100}) WITHIN GROUP (ORDER BY elapsed_ms)").cast("int").alias(f"p{p}")
        for p in PERCENTILES
    ]
    return responses(spark, root).groupBy("api").agg(F.count("elapsed_ms").alias("n"), *cols)


def api_latency_percentiles_approx(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate latency percentiles per API in bounded memory (rank error about 1/accuracy)."""
    q = F.percentile_approx("elapsed_ms", [p / 100 for p in PERCENTILES], accuracy)
    agg = responses(spark, root).groupBy("api").agg(F.count("elapsed_ms").alias("n"), q.alias("q"))
    return agg.select("api", "n", *[F.col("q")[i].cast("int").alias(f"p{p}") for i, p in enumerate(PERCENTILES)])


def api_daily_health(spark: SparkSession, root: str) -> DataFrame:
    """Responses, share of successful ones with a grade, and exact 95th latency percentile of each API and UTC day.

    Rows are first counted by latency, so a busy API costs no task more than its distinct latencies.
    """
    by_latency = (
        responses(spark, root)
        .groupBy("api", utc_day("requested_at").alias("day"), "elapsed_ms")
        .agg(F.count("*").alias("n"), F.count_if(F.col("status") == 200).alias("ok"))
    )
    day = Window.partitionBy("api", "day")
    known = F.when(F.col("elapsed_ms").isNotNull(), F.col("n"))
    reached = 100 * F.sum(known).over(day.orderBy("elapsed_ms")) >= 95 * F.sum(known).over(day)
    health = by_latency.withColumn("reached", reached).groupBy("api", "day").agg(
        F.sum("n").alias("responses"),
        (100 * F.sum("ok") / F.sum("n")).alias("availability"),
        F.min(F.when(F.col("reached"), F.col("elapsed_ms"))).alias("p95_ms"),
    )
    return health.select("api", "day", "responses", "availability", grade("availability").alias("grade"), "p95_ms")


def latency_sketches(df: DataFrame) -> DataFrame:
    """A mergeable sketch of the latencies of each API and UTC day: a few kilobytes, whatever the number of responses."""
    known = df.where(F.col("elapsed_ms").isNotNull())
    return known.groupBy("api", utc_day("requested_at").alias("day")).agg(F.kll_sketch_agg_bigint(F.col("elapsed_ms").cast("long")).alias("sketch"))


def rolling_percentiles(sketches: DataFrame, days: int) -> DataFrame:
    """Latency percentiles of the ``days`` days up to each day that has a sketch, from the sketches alone."""
    reach = F.explode(F.sequence("day", F.date_add("day", days - 1)))
    periods = sketches.select("api", reach.alias("day"), "sketch").join(sketches.select("api", "day"), ["api", "day"])
    merged = periods.groupBy("api", "day").agg(F.kll_merge_agg_bigint("sketch").alias("sketch"))
    quantiles = [F.kll_sketch_get_quantile_bigint("sketch", F.lit(p / 100)).cast("int").alias(f"p{p}") for p in PERCENTILES]
    return merged.select("api", "day", F.kll_sketch_get_n_bigint("sketch").alias("n"), *quantiles)


def api_weekly_latency(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Approximate latency percentiles of the week up to each day. Responses are read once, for the stored daily sketches."""
    return rolling_percentiles(stored(latency_sketches(responses(spark, root)), "latency-sketches"), days)


def edit_nested(document: Column, key: str, edit: Callable[[Column], Column]) -> Column:
    """A map of JSON texts in which ``edit`` has changed the object at ``key``, itself read as a map.

    The edited object's values are texts. Other keys keep theirs.
    """
    return F.transform_values(document, lambda k, v: F.when(k == key, F.to_json(edit(F.from_json(v, "map<string,string>")))).otherwise(v))


def _tagged(meta: Column) -> Column:
    """The map with the entry ``source`` set."""
    return F.map_concat(F.map_filter(meta, lambda k, v: k != "source"), F.create_map(F.lit("source"), F.lit("quote_api")))


def _trimmed(meta: Column) -> Column:
    """The map without ``exchangeName``."""
    return F.map_filter(meta, lambda k, v: k != "exchangeName")


def quote_meta_maps(spark: SparkSession, root: str) -> DataFrame:
    """Each quote's meta object as a map, with a key read, a key set and a key dropped.

    ``currency`` and ``previous_close`` are read from the map, ``tagged`` adds a ``source``
    entry and ``trimmed`` drops ``exchangeName``. ``edited_result`` is the whole result with
    both edits made to the meta object inside it.
    """
    quotes = responses(spark, root).where(F.col("api") == "quote")
    result = F.from_json(F.get_json_object("body", "$.chart.result[0]"), "map<string,string>")
    meta = F.from_json(F.try_element_at("result", F.lit("meta")), "map<string,string>")
    return quotes.select("response_id", "symbol", result.alias("result")).withColumn("meta", meta).select(
        "response_id",
        "symbol",
        "meta",
        F.map_keys("meta").alias("keys"),
        F.try_element_at("meta", F.lit("currency")).alias("currency"),
        F.try_element_at("meta", F.lit("chartPreviousClose")).try_cast("double").alias("previous_close"),
        _tagged(F.col("meta")).alias("tagged"),
        _trimmed(F.col("meta")).alias("trimmed"),
        edit_nested(F.col("result"), "meta", lambda m: _tagged(_trimmed(m))).alias("edited_result"),
    )


API_STATUS_COUNTS_SQL = "SELECT api, status, COUNT(*) AS responses FROM api_responses GROUP BY api, status"
MOST_REQUESTED_SYMBOL_SQL = """
SELECT symbol, COUNT(*) AS responses FROM api_responses WHERE api = 'quote' GROUP BY symbol
ORDER BY responses DESC, MIN(response_id) LIMIT 1"""
API_LATENCY_PERCENTILES_SQL = """
SELECT api, COUNT(elapsed_ms) AS n,
  CAST(quantile_disc(elapsed_ms, 0.5) AS INTEGER) AS p50,
  CAST(quantile_disc(elapsed_ms, 0.95) AS INTEGER) AS p95,
  CAST(quantile_disc(elapsed_ms, 0.99) AS INTEGER) AS p99
FROM api_responses GROUP BY api"""
API_DAILY_HEALTH_SQL = """
SELECT api, CAST(requested_at AS DATE) AS day, COUNT(*) AS responses, 100.0::DOUBLE * COUNT(*) FILTER (status = 200) / COUNT(*) AS availability,
  CASE WHEN 10 * COUNT(*) FILTER (status = 200) >= 9 * COUNT(*) THEN 'A' WHEN 10 * COUNT(*) FILTER (status = 200) >= 8 * COUNT(*) THEN 'B'
    WHEN 10 * COUNT(*) FILTER (status = 200) >= 7 * COUNT(*) THEN 'C' ELSE 'F' END AS grade,
  CAST(list_sort(list(elapsed_ms) FILTER (elapsed_ms IS NOT NULL))[(95 * COUNT(elapsed_ms) + 99) // 100] AS INTEGER) AS p95_ms
FROM api_responses GROUP BY 1, 2"""
