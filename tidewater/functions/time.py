"""Epoch-aligned intervals: tumbling batches and sliding windows.

A micro-batch of length ``d`` is the interval ``[k*d, (k+1)*d)`` of the record's
time, aligned to the Unix epoch. Sliding windows of length ``L`` every ``S``
end on multiples of ``S``: ``[e - L, e)``. Spark's ``window`` aligns the start,
so the start offset is ``(-L) mod S``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seconds(duration: str | int | float) -> float:
    """A duration such as ``"4 seconds"`` or ``"1 minute"`` in seconds."""
    if isinstance(duration, (int, float)):
        return float(duration)
    num, unit = duration.strip().split()
    scale = {"second": 1, "seconds": 1, "minute": 60, "minutes": 60, "hour": 3600,
             "hours": 3600, "day": 86400, "days": 86400, "millisecond": 0.001, "milliseconds": 0.001}[unit.lower()]
    return float(num) * scale


def micros(duration: str | int | float) -> int:
    """A duration in whole microseconds."""
    return int(round(seconds(duration) * 1_000_000))


def interval_start(ts: Column | str, length: str | int | float) -> Column:
    """Start of the epoch-aligned interval of ``length`` holding ``ts``."""
    t = F.col(ts) if isinstance(ts, str) else ts
    d = micros(length)
    us = F.unix_micros(t)
    return F.timestamp_micros(us - F.pmod(us, F.lit(d)))


def tumbling(ts: Column | str, length: str) -> Column:
    """Tumbling ``window`` struct (usable for streaming watermark eviction)."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.window(t, length)


def sliding_end_aligned(ts: Column | str, length: str, slide: str) -> Column:
    """Sliding ``window`` struct whose windows end on multiples of ``slide``."""
    t = F.col(ts) if isinstance(ts, str) else ts
    start_us = (-micros(length)) % micros(slide)
    return F.window(t, length, slide, f"{start_us} microseconds")
