"""Strict parsing of scoring-request bodies, entirely in Spark expressions.

A body is valid when it is one strict JSON object (RFC 8259: no single
quotes, NaN or Infinity tokens, comments, leading zeros or byte-order mark)
whose key ``data_to_predict`` holds an array of arrays, each of exactly
``width`` finite numbers. Other keys are ignored.

``from_json`` with the options below rejects the non-standard tokens; on
top of it the body must start with ``{`` and end with ``}`` (after JSON
white space), nothing may follow the object, and each vector is checked for
its width, nulls and finite values, which ``from_json`` lets through.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BODY_SCHEMA = "data_to_predict ARRAY<ARRAY<DOUBLE>>, _corrupt_record STRING"

STRICT_JSON = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}

# One JSON object, optionally surrounded by JSON white space.
OBJECT_TEXT = r"^[ \t\n\r]*\{[\s\S]*\}[ \t\n\r]*$"

# ``from_json`` stops reading after the first value and ignores the rest.
MARKED_SCHEMA = "ARRAY<STRUCT<end: STRING>>"

INF = float("inf")


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (x != F.lit(INF)) & (x != F.lit(-INF))


def _is_one_value(body: Column) -> Column:
    """Whether ``body`` is a single JSON value: in an array before a mark that it can't contain, it is the first of two."""
    mark = F.md5(body.cast("binary"))
    options = {k: v for k, v in STRICT_JSON.items() if k != "columnNameOfCorruptRecord"}
    marked = F.from_json(F.concat(F.lit("["), body, F.lit(',{"end":"'), mark, F.lit('"}]')), MARKED_SCHEMA, options)
    return F.coalesce((F.size(marked) == 2) & (F.get(marked, F.lit(1))["end"] == mark), F.lit(False))


def parse_body(body: Column, width: int) -> Column:
    """``struct(vectors ARRAY<ARRAY<DOUBLE>>, error STRING)``; ``error`` is null for a valid body."""
    parsed = F.from_json(body, BODY_SCHEMA, STRICT_JSON)
    vectors = parsed["data_to_predict"]
    well_shaped = F.forall(
        vectors,
        lambda v: v.isNotNull() & (F.size(v) == F.lit(width)) & F.forall(v, _finite),
    )
    error = (
        F.when(body.isNull(), F.lit("request body is missing"))
        .when(
            ~body.rlike(OBJECT_TEXT) | parsed.isNull() | parsed["_corrupt_record"].isNotNull() | ~_is_one_value(body),
            F.lit("request body is not a strict JSON object"),
        )
        .when(vectors.isNull(), F.lit("data_to_predict is missing or is not an array of arrays"))
        .when(
            ~well_shaped,
            F.lit(f"each vector of data_to_predict must hold exactly {width} finite numbers"),
        )
    )
    return F.struct(F.when(error.isNull(), vectors).alias("vectors"), error.alias("error"))
