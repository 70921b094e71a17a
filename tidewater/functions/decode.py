"""Decoding message bytes to text.

Log keys and values are raw bytes. Text is read as UTF-8 with each maximal
invalid byte subsequence replaced by one U+FFFD, the practice the Unicode
standard recommends; ``make_valid_utf8`` does exactly that inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_text(raw: Column | str) -> Column:
    """Bytes -> string, invalid sequences repaired; null stays null."""
    c = F.col(raw) if isinstance(raw, str) else raw
    return F.make_valid_utf8(c.cast("string"))


def is_valid_utf8(raw: Column | str) -> Column:
    """True when the bytes are well-formed UTF-8; null for null."""
    c = F.col(raw) if isinstance(raw, str) else raw
    return F.is_valid_utf8(c.cast("string"))
