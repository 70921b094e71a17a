"""Keyed aggregates over ``(k, v)`` pairs.

Keys compare exactly (case and surrounding spaces matter) and a null key forms
its own group. Values are 64-bit; sums run under ANSI mode, so an overflow
raises instead of wrapping. Every aggregate here is algebraic, so Spark plans a
partial aggregate before the shuffle and a final one after it: a hot key costs
one partial row per input split, not one shuffled row per value.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _checked(result: Column, present: Column, what: str) -> Column:
    """``result``, raising when it is null although its inputs were present (an overflow).

    ``try_`` arithmetic returns null on overflow whatever the session's ANSI
    setting, so the error does not depend on configuration.
    """
    return F.when(result.isNull() & present, F.raise_error(F.lit(f"BIGINT overflow in {what}"))
                  ).otherwise(result)


def scale(df: DataFrame, factor: int = 10, value: str = "v", out: str = "v_scaled",
          keep: tuple[str, ...] = ("pair_id",)) -> DataFrame:
    """``value * factor`` as BIGINT; a product outside the 64-bit range raises."""
    v = F.col(value).cast("long")
    product = F.try_multiply(v, F.lit(factor).cast("long"))
    return df.select(*keep, _checked(product, v.isNotNull(), "scale").alias(out))


def checked_sum(v: Column | str, what: str = "sum") -> Column:
    """Aggregate: the BIGINT sum of ``v``, raising on overflow instead of wrapping."""
    c = (F.col(v) if isinstance(v, str) else v).cast("long")
    return _checked(F.try_sum(c), F.count(c) > 0, what)


def slice_by_position(df: DataFrame, order_col: str, n: int = 2,
                      block_size: int = 1 << 16) -> DataFrame:
    """Assign ``slice_id`` as a list of L rows is cut into ``n`` contiguous slices.

    Slice s holds positions ``[floor(s*L/n), floor((s+1)*L/n))``, so position p
    falls in slice ``floor(((p+1)*n - 1) / L)``. Positions come from a blocked
    prefix count, so no single task sees every row, however sparse the values are.
    """
    from tidewater.operators.ordered import positions

    if n < 1:
        raise ValueError("n must be at least 1")
    total = df.select(F.count(F.lit(1))).scalar()
    pos = positions(df, order_col, [], block_size, levels=3)
    return pos.withColumn(
        "slice_id",
        F.call_function("div", (F.col("pos") + 1) * F.lit(n) - 1, total).cast("int")).drop("pos")


def sum_by_key(df: DataFrame, k: str = "k", v: str = "v") -> DataFrame:
    """Per key: ``total`` (null when every value is null) and ``n`` non-null values."""
    return df.groupBy(k).agg(checked_sum(v, "sum_by_key").alias("total"),
                             F.count(v).alias("n"))


def two_level_aggregate(df: DataFrame, slice_col: str, k: str = "k", v: str = "v",
                        zero: int = 0) -> DataFrame:
    """Per key: the sum over slices of ``max(zero, max(v in slice))``.

    A (key, slice) with only null values adds nothing; keys whose values are
    all null are left out. The inner grouping on (key, slice) is a partial
    aggregate of the outer one, so both levels run over one shuffle of partial
    maxima plus a small second exchange.
    """
    inner = (df.filter(F.col(v).isNotNull())
             .groupBy(k, slice_col)
             .agg(F.greatest(F.lit(zero).cast("long"), F.max(F.col(v).cast("long"))).alias("_m")))
    return inner.groupBy(k).agg(checked_sum("_m", "two_level_aggregate").alias("total"))


def sum_count_by_key(df: DataFrame, k: str = "k", v: str = "v") -> DataFrame:
    """Mergeable per-key ``(s, c)``: adding results over disjoint inputs gives the union's."""
    return (df.filter(F.col(v).isNotNull()).groupBy(k)
            .agg(checked_sum(v, "sum_count_by_key").alias("s"), F.count(v).alias("c")))


def merge_sum_counts(*parts: DataFrame, k: str = "k") -> DataFrame:
    """Combine partial ``(k, s, c)`` results by adding both fields."""
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return u.groupBy(k).agg(checked_sum("s", "merge").alias("s"), F.sum("c").alias("c"))


def mean_from_sum_count(sc: DataFrame, k: str = "k", truncate: bool = True) -> DataFrame:
    """``mean`` from ``(s, c)``: integer quotient toward zero then double, or true mean."""
    mean = (F.expr("s div c").cast("double") if truncate
            else F.col("s").cast("double") / F.col("c").cast("double"))
    return sc.select(k, mean.alias("mean"))


def truncated_mean_by_key(df: DataFrame, k: str = "k", v: str = "v") -> DataFrame:
    """Per key: ``sum div count`` (truncated toward zero) as a double."""
    return mean_from_sum_count(sum_count_by_key(df, k, v), k, truncate=True)


def mean_by_key(df: DataFrame, k: str = "k", v: str = "v") -> DataFrame:
    """Per key: the arithmetic mean as a double, also where the sum leaves 64 bits."""
    sums = df.filter(F.col(v).isNotNull()).groupBy(k).agg(
        F.sum(F.col(v).cast("decimal(20,0)")).alias("s"), F.count(v).alias("c"))
    return mean_from_sum_count(sums, k, truncate=False)


def collect_by_key(df: DataFrame, k: str = "k", v: str = "v") -> DataFrame:
    """Per key: every non-null value, duplicates kept, sorted; ``n`` counts all rows.

    One key's list is, by definition, the size of that key's data. A hot key
    is assembled from per-split partial lists (``collect_list`` is a partial
    aggregate), so the shuffle carries lists, not single values.
    """
    return df.groupBy(k).agg(F.sort_array(F.collect_list(v)).alias("vals"),
                             F.count(F.lit(1)).alias("n"))


def _fitting(total: Column, what: str) -> Column:
    """A decimal total as BIGINT, raising where it doesn't fit."""
    return _checked(total.try_cast("bigint"), total.isNotNull(), what)


def sliding_sum_by_key(df: DataFrame, ts: str, k: str, v: str, length: str, slide: str) -> DataFrame:
    """Per key and sliding window ending on multiples of ``slide``: ``total`` of ``v`` and ``n`` non-null values.

    Values are first added up in panes, the stretches of time that windows share, so each is
    read and shuffled once however many windows hold it. Sums are exact in between; a total
    beyond 64 bits raises an error. A streaming frame is summed window by window, as its
    state needs one aggregation.
    """
    from tidewater.functions.time import interval_start, micros, sliding_end_aligned

    w = sliding_end_aligned("pane", length, slide)
    exact = F.sum(F.col(v).cast("decimal(20,0)"))
    if df.isStreaming:
        summed = df.withColumn("pane", F.col(ts)).groupBy(w.alias("w"), k).agg(exact.alias("total"), F.count(v).alias("n"))
    else:
        pane = math.gcd(micros(length), micros(slide))
        panes = df.groupBy(interval_start(ts, pane / 1_000_000).alias("pane"), k).agg(exact.alias("part"), F.count(v).alias("m"))
        summed = panes.groupBy(w.alias("w"), k).agg(F.sum("part").alias("total"), F.sum("m").alias("n"))
    return summed.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), k,
                         _fitting(F.col("total"), "sliding_sum_by_key").alias("total"), "n")


def with_unit_weight(df: DataFrame, out: str = "n") -> DataFrame:
    """Pairs each row with the weight 1, ready for a keyed sum."""
    return df.withColumn(out, F.lit(1).cast("long"))
