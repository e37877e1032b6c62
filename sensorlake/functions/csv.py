"""Splitting one CSV line into fields by position, as built-in regex expressions.

Fields split on commas outside double quotes. A quoted field drops its quotes,
reads ``""`` as one quote and keeps commas; an unquoted field, which doesn't start
with a quote but may hold some, is kept as it is, untrimmed. A trailing carriage return is not part of the line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELD = r'("(?:[^"]|"")*"|(?:[^,"][^,]*)?)'


def strip_carriage_return(line: Column) -> Column:
    return F.regexp_replace(line, "\r$", "")


def fields_pattern(n: int) -> str:
    """Regex matching a whole line of exactly ``n`` fields, one group per field."""
    return "^" + ",".join([_FIELD] * n) + "$"


def unquote(field: Column) -> Column:
    """Drop surrounding quotes and undouble inner quotes; an empty field becomes NULL.

    Only quoted fields reach a regex; unquoted fields are kept as they are.
    """
    inner = F.substring(field, F.lit(2), F.length(field) - F.lit(2))
    value = F.when(field.startswith('"'), F.regexp_replace(inner, '""', '"')).otherwise(field)
    return F.nullif(value, F.lit(""))


def split_fields(line: Column, n: int) -> tuple[Column, list[Column]]:
    """(whether the line has exactly ``n`` well-formed fields, the ``n`` unquoted fields).

    Lines without a double quote, nearly all of them, are split on commas; only
    quoted lines go through the full-line pattern.
    """
    pattern = fields_pattern(n)
    quoted = F.instr(line, '"') > F.lit(0)
    plain = F.split(line, ",", -1)
    ok = F.when(quoted, line.rlike(pattern)).otherwise(F.size(plain) == F.lit(n))
    fields = [
        unquote(
            F.when(quoted, F.regexp_extract(line, pattern, i + 1)).otherwise(F.try_element_at(plain, F.lit(i + 1)))
        )
        for i in range(n)
    ]
    return ok, fields
