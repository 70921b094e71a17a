"""Order-dependent computations without one task per group.

Window functions partitioned by a log partition put all of that partition in
one task; a hot partition then stalls the job. These helpers cut the ordering
column into fixed-width blocks and work inside each block (at most
``block_size`` distinct values per window). Results are carried across blocks
through per-block summaries, themselves grouped into super-blocks of
``block_size`` blocks, so windows see at most ``block_size`` rows: a
carry within a super-block, then a carry across super-blocks (one row each).
Values spread over the whole 64-bit range need a third level, super-blocks of
super-blocks, to keep the last carry as short.

The per-row side leaves its window hash-partitioned and sorted on the block
key, so joining the carried summaries back shuffles only the summaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 16
_BLK = "_blk"
_SUP = "_sup"


def _div(c: str, n: int) -> Column:
    """``c div n``: exact 64-bit arithmetic, and never null, so the optimizer adds no
    null filter that would stop identical exchanges of two branches from being shared."""
    return F.coalesce(F.expr(f"`{c}` div {int(n)}"), F.lit(0).cast("long"))


def with_block(df: DataFrame, order_col: str, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Adds the block id ``order_col div block_size``."""
    return df.withColumn(_BLK, _div(order_col, block_size))


def _before(group_cols: list[str], order: str, descending: bool = False) -> Window:
    o = F.col(order).desc() if descending else F.col(order)
    return Window.partitionBy(*group_cols).orderBy(o).rowsBetween(Window.unboundedPreceding, -1)


def _carry(blocks: DataFrame, group_cols: list[str], value: str, agg, block_size: int,
           out: str, descending: bool = False, levels: int = 2) -> DataFrame:
    """Per block: ``agg`` of ``value`` over all earlier blocks of the group (exclusive).

    With ``descending`` the carry runs from the later blocks instead. From ``levels`` 3 on,
    super-blocks are carried like blocks, through super-blocks of their own.
    """
    b = blocks.withColumn(_SUP, _div(_BLK, block_size))
    inner = b.select(*group_cols, _SUP, _BLK,
                     agg(value).over(_before([*group_cols, _SUP], _BLK, descending)).alias("_in"))
    sups = b.groupBy(*group_cols, _SUP).agg(agg(value).alias("_sv"))
    if levels > 2:
        outer = _carry(sups.withColumnRenamed(_SUP, _BLK), group_cols, "_sv", agg, block_size, "_out",
                       descending, levels - 1).withColumnRenamed(_BLK, _SUP)
    else:
        outer = sups.select(*group_cols, _SUP,
                            agg("_sv").over(_before(group_cols, _SUP, descending)).alias("_out"))
    return inner.join(outer, [*group_cols, _SUP]).select(
        *group_cols, _BLK, _combine(agg, F.col("_in"), F.col("_out")).alias(out))


def _combine(agg, a: Column, b: Column) -> Column:
    if agg is F.sum:
        return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
    if agg is F.min:
        return F.least(a, b)
    return F.greatest(a, b)


def positions(df: DataFrame, order_col: str, group_cols: list[str],
              block_size: int = DEFAULT_BLOCK, out: str = "pos", levels: int = 2) -> DataFrame:
    """0-based position of each row in ``order_col`` order within ``group_cols``.

    ``order_col`` must be an integer column, unique within the group. Use ``levels`` 3 where
    its values may be spread over the whole 64-bit range.
    """
    b = with_block(df, order_col, block_size)
    keys = [*group_cols, _BLK]
    whole = Window.partitionBy(*keys)
    local = (b.withColumn("_local", F.row_number().over(whole.orderBy(order_col)) - 1)
             .withColumn("_n", F.count(F.lit(1)).over(whole)))
    # Block summaries come from the same window pass, already partitioned by block,
    # so both uses of ``local`` share one exchange and the summary needs no shuffle.
    counts = local.select(*keys, "_n").distinct()
    bases = _carry(counts, group_cols, "_n", F.sum, block_size, "_base", levels=levels)
    return (local.join(bases, keys)
            .withColumn(out, (F.col("_base") + F.col("_local")).cast("long"))
            .drop("_base", "_local", "_n", _BLK))


def prior_max(df: DataFrame, value_col: str, order_col: str, group_cols: list[str],
              block_size: int = DEFAULT_BLOCK, out: str = "prior_max") -> DataFrame:
    """Largest ``value_col`` among rows of the group with a lower ``order_col``."""
    b = with_block(df, order_col, block_size)
    keys = [*group_cols, _BLK]
    within = Window.partitionBy(*keys).orderBy(order_col).rangeBetween(
        Window.unboundedPreceding, -1)
    local = (b.withColumn("_inner", F.max(value_col).over(within))
             .withColumn("_bmax", F.max(value_col).over(Window.partitionBy(*keys))))
    blocks = local.select(*keys, "_bmax").distinct()
    carried = _carry(blocks, group_cols, "_bmax", F.max, block_size, "_outer")
    return (local.join(carried, keys)
            .withColumn(out, F.greatest("_inner", "_outer"))
            .drop("_inner", "_outer", "_bmax", _BLK))


def successor_gaps(df: DataFrame, order_col: str, group_cols: list[str],
                   block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Pairs of consecutive distinct values ``a < b`` with ``b > a + 1``.

    Returns ``group_cols`` plus ``prev`` and ``next``. Inside a block the
    predecessor comes from ``lag``; the first value of a block pairs with the
    largest value of all earlier blocks.
    """
    b = with_block(df.select(*group_cols, order_col), order_col, block_size)
    keys = [*group_cols, _BLK]
    w = Window.partitionBy(*keys).orderBy(order_col)
    whole = Window.partitionBy(*keys)
    local = b.select(*keys, F.lag(order_col).over(w).alias("prev"),
                     F.col(order_col).alias("next"),
                     F.min(order_col).over(whole).alias("_lo"),
                     F.max(order_col).over(whole).alias("_hi"))
    blocks = local.select(*keys, "_lo", "_hi").distinct()
    carried = _carry(blocks, group_cols, "_hi", F.max, block_size, "prev")
    outer = blocks.join(carried, keys).select(*group_cols, "prev", F.col("_lo").alias("next"))
    return (local.select(*group_cols, "prev", "next").unionByName(outer)
            .filter(F.col("prev").isNotNull() & (F.col("next") > F.col("prev") + 1)))

