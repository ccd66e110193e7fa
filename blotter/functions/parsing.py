"""Strict CSV and JSON parsing. Spark's built-in readers tolerate malformed input that must be rejected here."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.columns import ColumnOrName, column

# An RFC 4180 field. Possessive quantifiers never backtrack, so matching takes linear time and cannot overflow the stack.
_CSV_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+'


def csv_fields(line: ColumnOrName, num_fields: int) -> Column:
    """Split a CSV record into raw fields. Return null unless it has exactly `num_fields` fields, all well-formed."""
    terminated = F.concat(line, F.lit(","))
    is_well_formed = terminated.rlike(rf"\A(?:(?:{_CSV_FIELD}),){{{num_fields}}}\z")
    return F.when(
        is_well_formed, F.regexp_extract_all(terminated, F.lit(rf"\G({_CSV_FIELD}),"))
    )


def csv_value(field: Column) -> Column:
    """Unquote a raw CSV field, returning null if the value is empty."""
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.nullif(F.when(field.startswith('"'), unquoted).otherwise(field), F.lit(""))


def parse_if_matches(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    """Cast `text` to `data_type`. Return null unless it fully matches `pattern` and the cast succeeds."""
    return F.when(
        column(text).rlike(rf"\A(?:{pattern})\z"), column(text).try_cast(data_type)
    )


def json_object(payload: ColumnOrName) -> Column:
    """Parse the payload as a variant. Return null unless it is exactly one valid JSON object.

    `try_parse_json` ignores trailing content after the first value. No trailing content is valid both inside an
    array and inside an object, so the payload is wrapped and parsed both ways.
    """
    in_array = F.try_parse_json(F.concat(F.lit("["), payload, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"value":'), payload, F.lit("}")))
    is_object = column(payload).rlike(r"\A\s*\{") & in_array.isNotNull()
    return F.when(is_object, F.variant_get(in_object, "$.value", "variant"))


def json_member_type(document: ColumnOrName, name: str) -> Column:
    """Return the Spark type name of a top-level field, such as `STRING` or `BIGINT`, or `VOID` if missing or null."""
    return F.coalesce(
        F.schema_of_variant(F.variant_get(document, f"$.{name}", "variant")),
        F.lit("VOID"),
    )
