"""Reading stored JSON documents with the variant type.

``try_parse_json`` turns each body into a variant once; paths are then read with
``try_variant_get``, so malformed bodies, missing keys and values of the wrong type
give NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.columns import as_column

NUMERIC_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def parse(col) -> Column:
    """The text parsed as JSON into a variant, NULL when it is not valid JSON."""
    return F.try_parse_json(as_column(col))


def kind(v: Column) -> Column:
    """The JSON kind of a variant value, upper case (STRING, BIGINT, DOUBLE, ARRAY, ...)."""
    return F.upper(F.regexp_replace(F.schema_of_variant(v), r"[<(].*$", ""))


def get_variant(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant")


def get_string(v: Column, path: str) -> Column:
    """A string field; NULL when missing or of another JSON kind."""
    value = get_variant(v, path)
    return F.when(kind(value) == "STRING", F.try_variant_get(value, "$", "string"))


def get_number(v: Column, path: str, target: str = "double") -> Column:
    """A numeric field given as a JSON number or a string holding a decimal number."""
    value = get_variant(v, path)
    k = kind(value)
    text = F.try_variant_get(value, "$", "string")
    numeric_text = F.regexp_replace(text, r"^\s+|\s+\z", "").rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z")
    as_number = F.when(k.isin(*NUMERIC_KINDS) | k.startswith("DECIMAL"), F.try_variant_get(value, "$", target))
    from_text = F.when((k == "STRING") & numeric_text, F.regexp_replace(text, r"^\s+|\s+\z", "").try_cast(target))
    return F.coalesce(as_number, from_text)


def get_array(v: Column, path: str) -> Column:
    """An array field as ``array<variant>``; NULL when missing or not an array."""
    return F.try_variant_get(v, path, "array<variant>")
