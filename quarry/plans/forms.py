"""Validation and labelling of submitted person forms (``person_forms``) and the
day-of-birth trait lookup (``day_traits``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from quarry.functions.cleaning import whole_number
from quarry.functions.text import WHITESPACE, ascii_digits, strip_space
from quarry.operators.columns import age_band, cast_columns, eligibility
from quarry.operators.schemas import schema_errors
from quarry.operators.validation import error_list, full_match, route, validate_domain
from quarry.session import work_dir
from quarry.sources.tables import read_table

VISIT_DAYS = ("Monday", "Tuesday")
PAN_FORMAT = r"[A-Z]{5}[0-9]{4}[A-Z]"
AADHAAR_FORMAT = r"[2-9][0-9]{3}(?:[0-9]{8}| [0-9]{4} [0-9]{4})"

# One '@' with text before it and two or more parts joined by dots after it.
USABLE_EMAIL = r"[^@]+@[^@.]+(?:\.[^@.]+)+"

#: What a form must hold; its identifiers and day of birth may be left out.
FORM_SCHEMA = StructType(
    [
        StructField("full_name", StringType(), False),
        StructField("age", IntegerType(), False, {"min": 0, "max": 120}),
        StructField("email", StringType(), False, {"pattern": USABLE_EMAIL}),
        StructField("visit_day", StringType(), False, {"allowed": list(VISIT_DAYS)}),
        StructField("birth_day", IntegerType(), True, {"min": 1, "max": 31}),
        StructField("pan", StringType(), True, {"pattern": PAN_FORMAT}),
        StructField("aadhaar", StringType(), True, {"pattern": AADHAAR_FORMAT}),
    ]
)


def forms(spark: SparkSession, root: str, distinct: bool = True) -> DataFrame:
    rows = read_table(spark, root, "person_forms")
    return rows.dropDuplicates(["form_id"]) if distinct else rows


def form_typed_fields(spark: SparkSession, root: str) -> DataFrame:
    """The typed age and birth day as numbers, NULL where the entry is none, and the form id as text."""
    numbers = [whole_number(c).try_cast("int").alias(c) for c in ("age", "birth_day")]
    return cast_columns(forms(spark, root).select("form_id", *numbers), {"form_id": "string"})


def form_age_bands(spark: SparkSession, root: str) -> DataFrame:
    """child, teenager, adult or senior citizen from the typed age."""
    age = whole_number("age")
    return forms(spark, root).select("form_id", age.alias("age_value"), age_band(age).alias("age_band"))


def form_age_eligibility(spark: SparkSession, root: str) -> DataFrame:
    """eligible, just okay or not eligible against the age of 18."""
    age = whole_number("age")
    return forms(spark, root).select("form_id", age.alias("age_value"), eligibility(age).alias("eligibility"))


def form_identifier_check(spark: SparkSession, root: str) -> DataFrame:
    """Format checks of PAN and Aadhaar numbers."""
    return forms(spark, root).select(
        "form_id", full_match("pan", PAN_FORMAT).alias("pan_valid"), full_match("aadhaar", AADHAAR_FORMAT).alias("aadhaar_valid")
    )


def validate_forms(df: DataFrame) -> DataFrame:
    """Field-by-field errors of each form, in a fixed order."""
    age = whole_number("age")
    rules = [
        ("name_missing", F.col("full_name").isNull()),
        ("age_invalid", F.col("age").isNull() | age.isNull()),
        ("age_negative", age < 0),
        ("email_missing", F.col("email").isNull()),
        ("visit_day_invalid", ~validate_domain("visit_day", VISIT_DAYS)),
    ]
    return df.select("form_id", "full_name", age.alias("age_value"), "email", "visit_day", error_list(rules).alias("errors"))


def form_validation_routing(spark: SparkSession, root: str) -> DataFrame:
    """Validate every form row, write accepted and rejected forms to separate tables,
    and return all rows with their errors."""
    checked = validate_forms(forms(spark, root, distinct=False))
    out = work_dir(spark, "forms")
    accepted, rejected = route(checked)
    accepted.write.mode("overwrite").parquet(f"{out}/accepted")
    rejected.write.mode("overwrite").parquet(f"{out}/rejected")
    back = spark.read.parquet(f"{out}/accepted").withColumn("errors", F.array().cast("array<string>"))
    return back.unionByName(spark.read.parquet(f"{out}/rejected"))


def form_field_errors(spark: SparkSession, root: str) -> DataFrame:
    """Each field of a form that is missing, of the wrong type, or breaks a rule of the declared schema."""
    rows = forms(spark, root)
    record = F.parse_json(F.to_json(F.struct(*FORM_SCHEMA.names)))
    return rows.select("form_id", F.inline(schema_errors(record, FORM_SCHEMA)).alias("field", "error"))


def register(forms: DataFrame) -> DataFrame:
    """One typed row per usable ``email``, from its latest form, and the number of its forms."""
    latest = F.max_by(F.struct("form_id", "full_name", "age", "birth_day"), F.struct("submitted_at", "form_id"))
    people = forms.groupBy("email").agg(latest.alias("last"), F.count_distinct("form_id").alias("forms"))
    age = whole_number("last.age")
    day = F.when(strip_space("last.birth_day").rlike(r"^[+-]?[0-9]+\z"), whole_number("last.birth_day"))
    return people.select(
        "email",
        "last.form_id",
        "last.full_name",
        F.when(age >= 0, age).alias("age"),
        F.when(day.between(1, 31), day).cast("int").alias("birth_day"),
        "forms",
    )


def signup_register(spark: SparkSession, root: str) -> DataFrame:
    """Write a register of people by email address, and the forms without a usable address as rejects."""
    rows = forms(spark, root, distinct=False).withColumn("email", F.lower(strip_space("email")))
    usable = F.coalesce(full_match("email", USABLE_EMAIL) & ~F.col("email").rlike(WHITESPACE), F.lit(False))
    out = work_dir(spark, "register")
    rows.where(~usable).write.parquet(f"{out}/rejected")
    register(rows.where(usable)).write.parquet(f"{out}/people")
    return spark.read.parquet(f"{out}/people")


def day_trait_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Label and seven numbered traits for each form's day of birth, or a status."""
    day_text = strip_space("birth_day")
    numeric = F.coalesce(day_text.rlike(r"^[+-]?\p{Nd}+\z"), F.lit(False))
    number = ascii_digits(day_text).try_cast("decimal(38,0)")
    in_range = number.between(1, 31)
    status = F.when(~numeric, "not numeric").when(F.coalesce(in_range, F.lit(False)), "ok").otherwise("out of range")
    people = forms(spark, root).select("form_id", status.alias("status"), F.when(status == "ok", number.cast("int")).alias("day"))
    lookup = read_table(spark, root, "day_traits").select(F.explode("days").alias("day"), "label", "traits")
    # The lookup has one row per day of the month, so broadcasting it is always safe.
    joined = people.join(F.broadcast(lookup), "day", "left")
    return joined.select(
        "form_id", F.posexplode_outer("traits").alias("position", "trait"), "label", "status"
    ).select("form_id", (F.col("position") + 1).cast("int").alias("position"), "label", "trait", "status")


_DEDUP = "WITH f AS (SELECT DISTINCT ON (form_id) * FROM person_forms)"
_AGE = (
    "CASE WHEN regexp_full_match(trim(age), '[+-]?[0-9]+(\\.0*)?') "
    "THEN CAST(regexp_extract(trim(age), '^([+-]?[0-9]+)', 1) AS BIGINT) END"
)
FORM_AGE_BANDS_SQL = f"""{_DEDUP}, a AS (SELECT form_id, {_AGE} AS age_value FROM f)
SELECT form_id, age_value, CASE WHEN age_value BETWEEN 0 AND 12 THEN 'child' WHEN age_value BETWEEN 13 AND 19 THEN 'teenager'
  WHEN age_value BETWEEN 20 AND 45 THEN 'adult' WHEN age_value > 45 THEN 'senior citizen' END AS age_band FROM a"""
FORM_AGE_ELIGIBILITY_SQL = f"""{_DEDUP}, a AS (SELECT form_id, {_AGE} AS age_value FROM f)
SELECT form_id, age_value, CASE WHEN age_value > 18 THEN 'eligible' WHEN age_value = 18 THEN 'just okay'
  WHEN age_value < 18 THEN 'not eligible' END AS eligibility FROM a"""
FORM_IDENTIFIER_CHECK_SQL = f"""{_DEDUP}
SELECT form_id, regexp_full_match(pan, '[A-Z]{{5}}[0-9]{{4}}[A-Z]') AS pan_valid,
       regexp_full_match(aadhaar, '[2-9][0-9]{{3}}([0-9]{{8}}| [0-9]{{4}} [0-9]{{4}})') AS aadhaar_valid FROM f"""
FORM_VALIDATION_ROUTING_SQL = f"""
WITH a AS (SELECT *, {_AGE} AS age_value FROM person_forms)
SELECT form_id, full_name, age_value, email, visit_day, list_filter([
  CASE WHEN full_name IS NULL THEN 'name_missing' END,
  CASE WHEN age IS NULL OR age_value IS NULL THEN 'age_invalid' END,
  CASE WHEN age_value < 0 THEN 'age_negative' END,
  CASE WHEN email IS NULL THEN 'email_missing' END,
  CASE WHEN visit_day IS NULL OR visit_day NOT IN ('Monday', 'Tuesday') THEN 'visit_day_invalid' END], lambda x: x IS NOT NULL)
  AS errors FROM a"""
_WHOLE = "regexp_full_match({0}, '\\s*[+-]?[0-9]+(\\.0*)?\\s*')"
_NUMBER_ERROR = (
    f"CASE WHEN NOT {_WHOLE} AND NOT COALESCE(regexp_full_match({{0}}, '\\s*[+-]?[0-9.]+[eE][0-9]+\\s*'), false) THEN 'wrong_type' "
    f"WHEN CAST(trim({{0}}) AS DOUBLE) NOT BETWEEN {{1}} AND {{2}} THEN 'out_of_range' END"
)
FORM_FIELD_ERRORS_SQL = f"""{_DEDUP}, e AS (
  SELECT form_id, 'full_name' AS field, CASE WHEN full_name IS NULL THEN 'missing' END AS error FROM f
  UNION ALL SELECT form_id, 'age', CASE WHEN age IS NULL THEN 'missing' ELSE {_NUMBER_ERROR.format("age", 0, 120)} END FROM f
  UNION ALL SELECT form_id, 'birth_day', {_NUMBER_ERROR.format("birth_day", 1, 31)} FROM f
  UNION ALL SELECT form_id, 'email', CASE WHEN email IS NULL THEN 'missing' WHEN NOT regexp_full_match(email, '{USABLE_EMAIL}') THEN 'bad_format' END FROM f
  UNION ALL SELECT form_id, 'visit_day', CASE WHEN visit_day IS NULL THEN 'missing' WHEN visit_day NOT IN {VISIT_DAYS} THEN 'not_allowed' END FROM f
  UNION ALL SELECT form_id, 'pan', CASE WHEN NOT regexp_full_match(pan, '{PAN_FORMAT}') THEN 'bad_format' END FROM f
  UNION ALL SELECT form_id, 'aadhaar', CASE WHEN NOT regexp_full_match(aadhaar, '{AADHAAR_FORMAT}') THEN 'bad_format' END FROM f)
SELECT form_id, field, error FROM e WHERE error IS NOT NULL"""
