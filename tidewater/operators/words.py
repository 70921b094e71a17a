"""Word counting: per interval, over sliding windows, running, and top-k.

Every function takes a frame with a text column and a time column and works
on batch and streaming frames alike; the streaming jobs reuse them unchanged.
Counting is a ``groupBy(...).count()``: a partial aggregate runs before the
shuffle, so a very frequent word costs one row per input split per group.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.split import split_space, split_whitespace
from tidewater.functions.time import interval_start, micros, sliding_end_aligned

Splitter = Callable[[Column | str], Column]

SPLITTERS: dict[str, Splitter] = {"space": split_space, "whitespace": split_whitespace}

#: A block of the word index spans 2 ** 12 offsets.
INDEX_BLOCK_BITS = 12


def tokenize(df: DataFrame, text: str, splitter: Splitter, keep: list[str],
             with_pos: bool = True, out: str = "token") -> DataFrame:
    """One row per token: ``keep`` columns, ``pos`` (0-based) and the token."""
    if with_pos:
        return df.select(*keep, F.posexplode(splitter(text)).alias("pos", out)).withColumn(
            "pos", F.col("pos").cast("int"))
    return df.select(*keep, F.explode(splitter(text)).alias(out))


def count_words(tokens: DataFrame, group_cols: list[str], word: str = "word") -> DataFrame:
    """``n`` tokens per ``group_cols`` and word."""
    return tokens.groupBy(*group_cols, word).agg(F.count(F.lit(1)).alias("n"))


def word_count(df: DataFrame, text: str, splitter: Splitter) -> DataFrame:
    """``(word, n)`` over the whole input: one batch of a word count."""
    return count_words(tokenize(df, text, splitter, [], with_pos=False, out="word"), [])


def word_count_per_interval(df: DataFrame, ts: str, text: str, splitter: Splitter,
                            length: str) -> DataFrame:
    """``(batch_start, word, n)``: counts that restart every epoch-aligned interval."""
    keyed = df.select(interval_start(ts, length).alias("batch_start"), text)
    return count_words(tokenize(keyed, text, splitter, ["batch_start"], False, "word"),
                       ["batch_start"])


def word_count_windowed(df: DataFrame, ts: str, text: str, splitter: Splitter,
                        length: str, slide: str) -> DataFrame:
    """``(window_start, window_end, word, n)`` over windows ending on multiples of ``slide``.

    A line counts in every window holding its time (one or two for 6 s every
    4 s). The window column is Spark's ``window`` struct, so a streaming
    aggregation can evict closed windows after a watermark.
    """
    toks = tokenize(df.select(sliding_end_aligned(ts, length, slide).alias("w"), text),
                    text, splitter, ["w"], False, "word")
    return (toks.groupBy("w", "word").agg(F.count(F.lit(1)).alias("n"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "word", "n"))


def distinct_words_per_window(df: DataFrame, ts: str, text: str, splitter: Splitter,
                              length: str, slide: str, rsd: float | None = None) -> DataFrame:
    """``(window_start, window_end, distinct_estimate)`` per sliding window with tokens.

    Exact by default: distinct (window, word) pairs counted per window, both
    partial aggregates. With ``rsd`` a HyperLogLog++ estimate, which also runs
    in a streaming aggregation (exact distinct counts cannot).
    """
    toks = tokenize(df.select(sliding_end_aligned(ts, length, slide).alias("w"), text),
                    text, splitter, ["w"], False, "word")
    if rsd is None:
        per = toks.select("w", "word").distinct().groupBy("w").agg(
            F.count(F.lit(1)).cast("double").alias("distinct_estimate"))
    else:
        per = toks.groupBy("w").agg(F.approx_count_distinct("word", rsd).cast("double")
                                    .alias("distinct_estimate"))
    return per.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "distinct_estimate")


def top_words(counts: DataFrame, group_cols: list[str], k: int = 10) -> DataFrame:
    """The ``k`` most frequent words per group, ties broken by word (code-point order).

    The rank filter becomes a window group limit, applied before the shuffle
    as well as after it, so each split ships at most ``k`` rows per group.
    """
    w = Window.partitionBy(*group_cols).orderBy(F.col("n").desc(), F.col("word").asc())
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= k)
            .select(*group_cols, "rank", "word", "n"))


def rising_words(counts: DataFrame, length: str, k: int = 10, start: str = "interval_start") -> DataFrame:
    """The ``k`` words of each interval whose use rose most: ``(start, rank, word, n, before, surge)``.

    ``counts`` holds ``n`` per interval and word. ``before`` is the word's count in the interval
    before and ``surge`` the squared rise over the sum of both. An interval that follows
    one without any words has no rows.
    """
    after = F.timestamp_micros(F.unix_micros(start) + micros(length))
    both = (counts.select(start, "word", "n", F.lit(0).cast("long").alias("before"))
            .unionAll(counts.select(after, "word", F.lit(0).cast("long"), "n"))
            .groupBy(start, "word").agg(F.sum("n").alias("n"), F.sum("before").alias("before")))
    rise = F.col("n") - F.col("before")
    surge = (rise * rise).cast("double") / (F.col("n") + F.col("before"))
    order = Window.partitionBy(start).orderBy(F.col("surge").desc(), "word")
    return (both.where("n > before").join(counts.select(after.alias(start)).distinct(), start, "left_semi")
            .withColumn("surge", surge).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select(start, "rank", "word", "n", "before", "surge"))


def index_words(messages: DataFrame, text: str, splitter: Splitter, tasks: int) -> DataFrame:
    """Which records hold a word: ``(word, partition, offsets, occurrences)``, offsets ascending.

    ``messages`` holds each record (partition, offset) once. Empty words are not indexed.
    Blocks of neighbouring offsets are dealt over ``tasks`` tasks and indexed there, so the
    memory of a task follows its share of the text. The blocks' lists are then strung together.
    """
    block = F.shiftright("offset", INDEX_BLOCK_BITS).alias("block")
    blocks = messages.select("partition", block, "offset", text).repartition(tasks, "partition", "block")
    tokens = tokenize(blocks, text, splitter, ["partition", "block", "offset"], False, "word").where("word <> ''")
    lists = (tokens.groupBy("word", "partition", "block")
             .agg(F.sort_array(F.collect_set("offset")).alias("offsets"), F.count(F.lit(1)).alias("n")))
    return (lists.groupBy("word", "partition")
            .agg(F.sort_array(F.collect_list(F.struct("block", "offsets"))).alias("lists"), F.sum("n").alias("occurrences"))
            .select("word", "partition", F.flatten("lists.offsets").alias("offsets"), "occurrences"))


def find_records(index: DataFrame, wanted: list[str]) -> DataFrame:
    """``(partition, offset)`` of the records that hold all ``wanted`` words, from the index alone."""
    found = index.where(F.col("word").isin(*wanted)).select("partition", F.explode("offsets").alias("offset"))
    return found.groupBy("partition", "offset").count().where(F.col("count") == len(set(wanted))).drop("count")


def running_snapshots(df: DataFrame, ts: str, text: str, splitter: Splitter,
                      length: str, before: DataFrame | None = None) -> DataFrame:
    """Totals of every word seen so far, after each non-empty interval.

    For a word whose count changes at intervals b1 < b2 < ..., the total after
    b_i holds for every non-empty interval in [b_i, b_{i+1}). Each such run is
    expanded over its intervals and kept where an interval holds a line, so
    the output is built without pairing every word with every interval.
    Interval arithmetic is on epoch microseconds (plain integers). ``before`` (word, n)
    holds totals from before the first interval.
    """
    from tidewater.session import BROADCAST_ROW_LIMIT

    step = micros(length)
    lines = df.select(interval_start(ts, length).alias("batch_start"), text)
    nonempty = lines.select(F.unix_micros("batch_start").alias("b")).distinct()
    # The distinct intervals are at most the intervals between the first and the
    # last one: a bound from one cheap min/max that decides the broadcast.
    first, last = lines.select(F.min(F.unix_micros("batch_start")),
                               F.max(F.unix_micros("batch_start"))).first()
    if last is None:
        return df.sparkSession.createDataFrame([], "batch_start timestamp, word string, n bigint")
    if (last - first) // step + 1 <= BROADCAST_ROW_LIMIT:
        nonempty = F.broadcast(nonempty)
    per = count_words(tokenize(lines, text, splitter, ["batch_start"], False, "word"),
                      ["batch_start"]).withColumn("b", F.unix_micros("batch_start"))
    if before is not None:
        per = (per.select("b", "word", "n").unionByName(before.select(F.lit(first).alias("b"), "word", "n"))
               .groupBy("b", "word").agg(F.sum("n").alias("n")))
    # One window row per (word, non-empty batch of that word): a word's window holds at
    # most one row per batch, bounded by the time span, never by the data volume.
    w = Window.partitionBy("word").orderBy("b")
    runs = (per.withColumn("total", F.sum("n").over(
                w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .withColumn("until", F.coalesce(F.lead("b").over(w) - F.lit(step), F.lit(last))))
    expanded = runs.select(F.explode(F.sequence("b", "until", F.lit(step))).alias("b"),
                           "word", F.col("total").alias("n"))
    kept = expanded.join(nonempty, "b", "left_semi")
    return kept.select(F.timestamp_micros("b").alias("batch_start"), "word", "n")
