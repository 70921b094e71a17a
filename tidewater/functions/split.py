"""Tokenising with the JVM ``String.split`` rule, as column expressions.

``String.split(regex)`` drops trailing empty tokens, keeps leading and interior
ones, and turns the empty string into one empty token. Spark's ``split`` keeps
trailing empties, so the trailing delimiters are trimmed first, in time linear in the text:

* ``""``                  -> ``[""]``
* only delimiters          -> ``[]``
* otherwise               -> ``split(stripped, delimiter)``
* null                    -> null (an exploded null gives no rows)
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A single space, as split by ``line.split(" ")``.
SPACE = " "
# ASCII whitespace runs, as split by ``line.split("\\s+")``: space, tab, line feed,
# vertical tab, form feed and carriage return. Java's ``\s`` without the Unicode
# flag is exactly this set, so no-break and ideographic spaces stay inside words.
WHITESPACE_RUN = r"[ \t\n\x0B\f\r]+"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def jvm_split(text: Column | str, pattern: str, delimiters: str) -> Column:
    """Array of tokens of ``text`` split on regex ``pattern`` by the JVM rule.

    ``delimiters`` holds the characters of which each match of ``pattern`` consists.
    """
    t = _as_col(text)
    stripped = F.rtrim(t, F.lit(delimiters))
    return (F.when(t.isNull(), F.lit(None).cast("array<string>"))
            .when(t == F.lit(""), F.array(F.lit("")))
            .when(stripped == F.lit(""), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, pattern)))


def split_space(text: Column | str) -> Column:
    """Tokens split on single spaces; interior double spaces give empty tokens."""
    return jvm_split(text, SPACE, SPACE)


def split_whitespace(text: Column | str) -> Column:
    """Tokens split on runs of ASCII whitespace."""
    return jvm_split(text, WHITESPACE_RUN, " \t\n\x0B\f\r")


def split_fields(text: Column | str, delimiter: str) -> Column:
    """Fields between single characters ``delimiter`` by the JVM rule: trailing empty fields are dropped."""
    return jvm_split(text, delimiter, delimiter)
