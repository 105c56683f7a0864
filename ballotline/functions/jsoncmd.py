"""Strict parsing of JSON commands into typed columns.

A command must be one RFC 8259 JSON value with optional JSON white space
around it.  ``try_parse_json`` already rejects NaN, single quotes, comments,
trailing commas, leading zeros and a byte-order mark, but it ignores text after
the first value.  Parsing the text inside ``[...]`` and inside ``{"x": ...}``
closes that hole: trailing text that completes one wrapper cannot complete the
other.  A text without ``]`` cannot complete the array by itself, so the second
parse is left out for it.  The value is read back out of the array wrapper.
Duplicate keys keep their last value (see ``session.REQUIRED_CONF``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BAD_JSON = "bad_json"
NOT_OBJECT = "not_object"
MISSING_ACTION = "missing_action"

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_FLOAT_TYPES = ("DOUBLE", "FLOAT")
_ASCII_SPACE = r"[ \t\n\r\x0b\x0c]"
_BIGINT_LIMIT = 9.2233720368547758e18


def in_array(text: Column) -> Column:
    """``text`` parsed as what an array holds, for ``only_value``; null when it is no JSON."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))


def only_value(text: Column, parsed: Column) -> Column:
    """The one value of ``text``, given what ``in_array`` found; null when text follows it."""
    as_member = F.try_parse_json(F.concat(F.lit('{"x":'), text, F.lit("}")))
    alone = F.when(text.contains("]"), as_member.isNotNull()).otherwise(member(parsed, "$[1]").isNull())
    return F.when(parsed.isNotNull() & alone, member(parsed, "$[0]"))


def strict_json(text: Column) -> Column:
    """The parsed variant when ``text`` is exactly one JSON value, else null."""
    return only_value(text, in_array(text))


def is_object(text: Column) -> Column:
    """Whether a text known to be one JSON value is an object."""
    return text.rlike(r"\A[ \t\n\r]*\{")


def variant_type(value: Column) -> Column:
    """The name of a variant's SQL type; null when ``value`` is SQL null."""
    return F.when(value.isNotNull(), F.schema_of_variant(value))


def json_type(value: Column, schema: Column | None = None) -> Column:
    """JSON type of a variant: string, number, boolean, null, array or object.

    Null when ``value`` is SQL null, which is how a missing key arrives.
    ``schema`` is its ``variant_type``, if that is at hand.
    """
    schema = variant_type(value) if schema is None else schema
    return (
        F.when(schema.isNull(), F.lit(None).cast("string"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .when(schema == "VOID", F.lit("null"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .otherwise(F.lit("number"))
    )


def member(value: Column, key: str) -> Column:
    """The member ``key`` of a JSON object, or what a path ``$...`` leads to, as a variant; null when absent."""
    return F.try_variant_get(value, key if key.startswith("$") else f"$.{key}", "variant")


def string_value(value: Column, jtype: Column) -> Column:
    """The string held by a variant, escapes resolved; null for other types."""
    return F.when(jtype == "string", F.try_variant_get(value, "$", "string"))


def integral_quantity(value: Column, jtype: Column, schema: Column | None = None) -> Column:
    """A BIGINT quantity from a JSON value, or null when it is unusable.

    Numbers must be integral and fit BIGINT (``3.0`` is 3, ``2.5`` is not).
    Strings must be an optional sign and ASCII digits amid optional ASCII
    white space.  Booleans, nulls, arrays and objects give null.
    ``schema`` is the value's ``variant_type``, if that is at hand.
    """
    schema = variant_type(value) if schema is None else schema
    text = F.try_variant_get(value, "$", "string")
    as_double = F.try_variant_get(value, "$", "double")
    number = (
        F.when(schema.isin(*_INTEGER_TYPES), F.try_variant_get(value, "$", "bigint"))
        .when(
            # by its digits: a cast would round a very small fraction away
            schema.startswith("DECIMAL") & text.rlike(r"\A-?[0-9]+(\.0*)?\z"),
            F.substring_index(text, ".", 1).try_cast("bigint"),
        )
        .when(
            schema.isin(*_FLOAT_TYPES)
            & (as_double == F.floor(as_double))
            & (F.abs(as_double) < F.lit(_BIGINT_LIMIT)),
            as_double.try_cast("bigint"),
        )
    )
    digits = text.rlike(rf"\A{_ASCII_SPACE}*[+-]?[0-9]+{_ASCII_SPACE}*\z")
    stripped = F.regexp_replace(text, rf"\A{_ASCII_SPACE}+|{_ASCII_SPACE}+\z", "")
    from_string = F.when(digits, stripped.try_cast("bigint"))
    return F.when(jtype == "number", number).when(jtype == "string", from_string)
