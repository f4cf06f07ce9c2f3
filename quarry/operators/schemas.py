"""Validation of nested records against a declared schema, listing every error with its path.

The schema is an ordinary ``StructType``. A field that is not nullable must be there; a nullable one
may be absent or null. A field's metadata can restrict its values further: ``allowed`` (a list of
texts), ``min`` and ``max`` (inclusive numbers) and ``pattern`` (a regular expression for the whole text).

Records are variants, so stored JSON bodies and table rows are checked by the same rules. Numbers may
be given as text, as forms and many services do; nothing else converts.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, DoubleType, IntegralType, StringType, StructField, StructType

from quarry.operators import json_docs as J
from quarry.operators.validation import full_match, validate_domain, validate_range

ERRORS = "array<struct<path:string,error:string>>"


def _no_errors() -> Column:
    return F.array().cast(ERRORS)


def _error(path: Column, name: str) -> Column:
    return F.array(F.struct(F.when(path == "", "$").otherwise(path).alias("path"), F.lit(name).alias("error")))


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` applied to a value that is computed once, however often the expression names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _kind(value: Column) -> Column:
    return F.coalesce(J.kind(value), F.lit("VOID"))


def _rule_errors(value: Column, field: StructField, path: Column) -> Column:
    """The first of the field's own rules that its value, already of the right type, breaks."""
    text, found = J.get_string(value, "$"), _no_errors()
    rules = field.metadata or {}
    if "pattern" in rules:
        found = F.when(~full_match(text, rules["pattern"]), _error(path, "bad_format")).otherwise(found)
    if "min" in rules or "max" in rules:
        inside = validate_range(J.get_number(value, "$"), rules.get("min"), rules.get("max"))
        found = F.when(~inside, _error(path, "out_of_range")).otherwise(found)
    if "allowed" in rules:
        found = F.when(~validate_domain(text, rules["allowed"]), _error(path, "not_allowed")).otherwise(found)
    return found


def _field_errors(record: Column, field: StructField, path: Column) -> Column:
    """Errors of one field of a record that is an object."""
    here = F.concat(path, F.when(path != "", ".").otherwise(""), F.lit(field.name))

    def check(value: Column) -> Column:
        typed = _value_errors(value, field.dataType, here)
        if field.metadata:
            typed = _bound(typed, lambda errors: F.when(F.size(errors) == 0, _rule_errors(value, field, here)).otherwise(errors))
        if field.nullable:
            return F.when(_kind(value) == "VOID", _no_errors()).otherwise(typed)
        return F.when(value.isNull(), _error(here, "missing")).otherwise(typed)

    return _bound(J.get_variant(record, f"$['{field.name}']"), check)


def _value_errors(value: Column, declared: DataType, path: Column) -> Column:
    wrong = _error(path, "wrong_type")
    if isinstance(declared, StructType):
        fields = [_field_errors(value, field, path) for field in declared]
        return F.when(_kind(value) == "OBJECT", F.concat(_no_errors(), *fields)).otherwise(wrong)
    if isinstance(declared, ArrayType):

        def element(item: Column, place: Column) -> Column:
            here = F.concat(path, F.lit("["), place.cast("string"), F.lit("]"))
            fine = _value_errors(item, declared.elementType, here)
            return F.when(_kind(item) == "VOID", _no_errors()).otherwise(fine) if declared.containsNull else fine

        return F.when(_kind(value) == "ARRAY", F.flatten(F.transform(J.get_array(value, "$"), element))).otherwise(wrong)
    if isinstance(declared, StringType):
        fits = _kind(value) == "STRING"
    elif isinstance(declared, BooleanType):
        fits = _kind(value) == "BOOLEAN"
    elif isinstance(declared, DoubleType):
        fits = J.get_number(value, "$").isNotNull()
    elif isinstance(declared, IntegralType):
        number = J.get_number(value, "$", "decimal(38,10)")
        fits = F.coalesce(number == F.floor(number), F.lit(False))
    else:
        raise TypeError(f"{declared.simpleString()} cannot be declared; use structs, arrays, strings, booleans, doubles and whole numbers")
    return F.when(fits, _no_errors()).otherwise(wrong)


def schema_errors(record: Column, declared: StructType) -> Column:
    """All errors of a variant as a list of ``path`` and ``error``, empty if it fits.

    Paths look like ``address.city`` or ``items[2].price``, with ``$`` for the whole record. Errors are
    ``missing``, ``wrong_type`` and those of the fields' rules: ``not_allowed``, ``out_of_range``
    and ``bad_format``. Fields inside a wrong one are not reported, and undeclared ones are ignored.
    """
    return _value_errors(record, declared, F.lit(""))


def json_errors(body, declared: dict[str, StructType], name: Column) -> Column:
    """Errors of a JSON text against the schema that ``name`` selects; ``invalid_json`` for NULL and broken texts, NULL for other names."""

    def check(record: Column) -> Column:
        chosen = reduce(lambda rest, key: F.when(name == key, schema_errors(record, declared[key])).otherwise(rest), declared, F.lit(None).cast(ERRORS))
        return F.when(record.isNull(), _error(F.lit(""), "invalid_json")).otherwise(chosen)

    return F.when(name.isin(*declared), _bound(J.parse(body), check))
