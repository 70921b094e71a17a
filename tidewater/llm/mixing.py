"""Mixing sources to target weights, in DataFrame operations alone.

Each source gets a share of all words by its weight, but no more than its words can
give when every document is repeated ``MOST_COPIES`` times; what it can't use goes to
the others by weight. A document is then taken floor(rate) times, plus once more with
a chance equal to the rate's fraction, decided by a seeded hash of its id; of a few seeds
each source uses the one that brings it closest to its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.shared import own_columns, saved
from tidewater.session import broadcast_if_small

MOST_COPIES = 3
#: Seeds tried for each source.
DRAWS = 32


def word_count(text: Column) -> Column:
    """Number of words between blanks (space and tab to carriage return); 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def cycling_weights(sources: DataFrame, weights: list[float]) -> DataFrame:
    """``sources`` with column weight: the given weights by name in code point order, again and again, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(order) - 1) % len(weights)
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place + 1).cast("double"))


def source_targets(sizes: DataFrame) -> DataFrame:
    """Target words per source from ``sizes`` (source, source_size, weight); the targets add up to all words.

    With sources ordered by the share at which they run out, those that reach their
    limit come first; the first one that doesn't sets the common share per unit of
    weight of all that follow. Sources without words or without weight get 0.
    """
    can = sizes.where("source_size > 0 and weight > 0").withColumn("most", MOST_COPIES * F.col("source_size"))
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy())
    share = (total - F.coalesce(F.sum("most").over(before), F.lit(0))) / F.sum("weight").over(onward)
    ranked = can.withColumn("share", share).withColumn("free", F.col("share") * F.col("weight") < F.col("most"))
    level = F.min(F.when(F.col("free"), F.struct(F.col("most") / F.col("weight"), F.col("share")))).over(
        Window.partitionBy())
    target = F.least(F.col("most").cast("double"), F.coalesce(level["share"] * F.col("weight"), F.col("most")))
    found = ranked.select("source", target.alias("target"))
    return (sizes.alias("s").join(found.alias("f"), F.col("s.source").eqNullSafe(F.col("f.source")), "left")
            .select("s.source", "s.source_size", F.coalesce("f.target", F.lit(0.0)).alias("target")))


def _extra(rate: Column, draw: Column | int, key: Column) -> Column:
    """1 with a chance equal to the fraction of ``rate``, decided by a hash of draw and key, else 0."""
    draw = F.lit(draw) if isinstance(draw, int) else draw
    return F.when(F.pmod(F.xxhash64(draw, key), F.lit(1 << 52)) / float(1 << 52) < rate - F.floor(rate), 1).otherwise(0)


def plan_mix(docs: DataFrame, weights: list[float], seed: int = 0) -> DataFrame:
    """``docs`` (doc_id, text, source) with size, source_size, target and copies.

    ``size`` is the document's number of words, ``source_size`` and ``target`` are its
    source's words and those the mix wants of it, and ``copies`` says how often the mix
    takes the document. A source of few documents can miss its target by one of them, so
    ``DRAWS`` seeds are tried for each source and the one that comes closest decides.
    Documents without words are never taken. Rows with equal doc_id are decided alike;
    columns with the added names are replaced.
    """
    sized = docs.drop("size", "source_size", "target", "copies").withColumn("size", word_count(F.col("text")))
    sizes = saved(sized.select("source", "doc_id", "size"), "sizes")
    sources = saved(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    rate = F.least(F.try_divide("target", "source_size"), F.lit(float(MOST_COPIES)))
    targets = saved(source_targets(cycling_weights(sources, weights)).withColumn("rate", F.coalesce(rate, F.lit(0.0)))
                    .withColumnRenamed("source", "of_source"), "targets")
    same = F.col("source").eqNullSafe(F.col("of_source"))
    seeds = range(seed, seed + DRAWS)
    missed = [F.abs(F.sum(F.col("size") * (F.floor("rate") + _extra(F.col("rate"), i, F.col("doc_id")))) - F.first("target"))
              for i in seeds]
    closest = (sizes.join(broadcast_if_small(targets), same).groupBy("of_source")
               .agg(F.array(*missed).alias("missed")).select(
                   F.col("of_source").alias("drawn"), (F.array_position("missed", F.array_min("missed")) - 1 + seed).cast("int").alias("draw")))
    plan = saved(targets.join(closest, F.col("of_source").eqNullSafe(F.col("drawn"))).drop("drawn"), "mix-plan")
    copies = F.floor("rate") + _extra(F.col("rate"), F.col("draw"), F.col("doc_id"))
    return (sized.join(broadcast_if_small(plan), same, "left")
            .withColumn("copies", F.when(F.col("size") > 0, copies).otherwise(0).cast("int"))
            .drop("of_source", "rate", "draw"))


def mix(docs: DataFrame, weights: list[float], seed: int = 0) -> DataFrame:
    """The mixed documents: the rows and columns of ``docs``, each row as often as the plan takes it."""
    def repeated(own: DataFrame) -> DataFrame:
        planned = plan_mix(own, weights, seed).where("copies > 0")
        return planned.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))

    return own_columns(docs, ("size", "source_size", "target", "copies", "copy", "of_source", "rate", "draw"), repeated)
