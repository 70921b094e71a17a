"""Parsing delimited messages: ``name,id`` orders and tab-separated lines.

No quoting and no trimming: a field keeps its spaces, quotes and carriage
returns. Fields are counted after trailing empty ones are dropped, as the JVM
``split`` does, so ``"a,"`` and ``","`` have fewer than two fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.functions.split import split_fields

COMMA = ","
TAB = "\t"

# Reasons a message cannot be parsed into two comma fields, in the order checked.
REASON_NULL = "null"
REASON_NO_COMMA = "no_comma"
REASON_MISSING_FIELD = "missing_field"


def comma_fields(text: Column | str) -> Column:
    """Comma fields of ``text`` with trailing empty fields dropped."""
    return split_fields(text, COMMA)


def malformed_reason(text: Column | str, min_fields: int = 2) -> Column:
    """Why ``text`` cannot yield ``min_fields`` comma fields, or null when it can."""
    t = F.col(text) if isinstance(text, str) else text
    return (F.when(t.isNull(), F.lit(REASON_NULL))
            .when(~t.contains(COMMA), F.lit(REASON_NO_COMMA))
            .when(F.size(comma_fields(t)) < min_fields, F.lit(REASON_MISSING_FIELD)))


def field(fields: Column, i: int) -> Column:
    """Field ``i`` (0-based) of an array, null when absent (no ANSI index error)."""
    return F.get(fields, i)


def tab_fields(text: Column | str) -> Column:
    """Tab-separated fields with trailing empty fields dropped."""
    return split_fields(text, TAB)
