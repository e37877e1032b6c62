"""Parsing payload text, JSON fields, numbers and times into typed columns.

Everything here is a built-in expression, so it stays inside whole-stage code
generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as text: optional sign, digits with an optional fraction,
# optional exponent. No surrounding white space, no NaN or Infinity.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# The two accepted reading-time layouts: `yyyy-MM-dd HH:mm:ss` and
# `yyyy-MM-ddTHH:mm:ssZ` (read as the same wall-clock time).
SPACE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-5][0-9]:[0-5][0-9]\z"
ISO_Z_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-5][0-9]:[0-5][0-9]Z\z"

# Payload reasons for quarantine.
NULL_PAYLOAD = "null_payload"
EMPTY_PAYLOAD = "empty_payload"
DUPLICATE_KEY = "duplicate_key"
INVALID_JSON = "invalid_json"


def payload_reject_reason(payload: Column) -> Column:
    """Why a payload cannot land, or NULL when it is valid JSON without repeated keys.

    The strict parser stops after one complete value, so the payload is parsed
    inside an array and inside an object; text after the value breaks at least
    one of them. The strict parser also rejects objects that hold a key twice.
    What it rejects is read again by a reader that allows just that: if both
    forms are fine there, a repeated key is the only fault.
    """
    in_array = F.concat(F.lit("["), payload, F.lit("]"))
    in_object = F.concat(F.lit('{"v":'), payload, F.lit("}"))
    standard = {"allowSingleQuotes": "false"}
    readable = (
        F.get(F.from_json(in_array, "array<string>", standard), F.lit(0)).isNotNull()
        & F.from_json(in_object, "v string", standard)["v"].isNotNull()
    )
    return (
        F.when(payload.isNull(), F.lit(NULL_PAYLOAD))
        .when(payload.rlike(r"^\s*$"), F.lit(EMPTY_PAYLOAD))
        .when(
            F.try_parse_json(in_array).isNotNull() & F.try_parse_json(in_object).isNotNull(),
            F.lit(None).cast("string"),
        )
        .when(readable, F.lit(DUPLICATE_KEY))
        .otherwise(F.lit(INVALID_JSON))
    )


def json_text(variant: Column, field: str) -> Column:
    """Top-level field as text, by exact key: strings unchanged, numbers as plain decimal text.

    A missing key, JSON null, or a document that is not an object gives NULL.
    """
    text = F.try_variant_get(variant, f"$.{field}", "string")
    kind = F.schema_of_variant(F.try_variant_get(variant, f"$.{field}", "variant"))
    number = F.try_variant_get(variant, f"$.{field}", "decimal(38,10)").cast("string")
    # A number written with an exponent is a double, whose text would have an exponent or ".0" too.
    exact = number.cast("double") == text.try_cast("double")
    plain = F.when(exact, F.regexp_replace(number, r"\.?0+$", "")).otherwise(text)
    return F.when(text.rlike(r"^-?[0-9.]+(E-?[0-9]+|\.0)\z") & (kind == "DOUBLE"), plain).otherwise(text)


def decimal_text_to_double(text: Column) -> Column:
    """Decimal-number text as double; any other text gives NULL."""
    return F.when(text.rlike(DECIMAL_TEXT), text.cast("double"))


def json_number(variant: Column, field: str) -> Column:
    """A JSON number, or a string holding a decimal number, as double; else NULL."""
    return decimal_text_to_double(json_text(variant, field))


def reading_time(text: Column, allow_iso_z: bool = True) -> Column:
    """Reading-time text as ``timestamp_ntz``; text in no accepted layout gives NULL.

    Both layouts keep every field at the same position, so the fields are cut
    by position once the layout is checked. Built from the fields, the result
    never depends on the session time zone, and impossible dates (February
    30th) give NULL.
    """
    accepted = text.rlike(SPACE_TIME)
    if allow_iso_z:
        accepted = accepted | text.rlike(ISO_Z_TIME)

    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).cast("int")

    return F.when(
        accepted, F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2))
    )


def epoch_millis_to_ntz(millis: Column) -> Column:
    """Epoch milliseconds as a UTC wall-clock ``timestamp_ntz``, independent of the session zone."""
    return F.timestamp_add("MILLISECOND", millis, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def hour_floor(ts: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the whole hour; NULL stays NULL."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def ntz_literal(moment) -> Column:
    """A ``timestamp_ntz`` literal from a naive ``datetime`` or text, independent of any time zone."""
    if isinstance(moment, Column):
        return moment
    text = moment.isoformat(sep=" ") if hasattr(moment, "isoformat") else str(moment)
    return F.lit(text).cast("timestamp_ntz")
