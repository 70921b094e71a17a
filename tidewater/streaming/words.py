"""Streaming word counts whose state lives in the query's checkpoint.

Each function returns a started query. The transforms are the batch ones, so
a stream and a batch over the same rows give the same counts:

* running totals        -- ``groupBy(word)``; every word re-emitted each batch
                            (complete mode), or only changed words (update mode)
* sliding windows       -- ``groupBy(window, word)``; update mode, optional watermark
* per interval          -- ``groupBy(interval, word)`` over record time, copies dropped
* per trigger           -- each micro-batch counted on its own, no state
* distinct words        -- HyperLogLog++ per sliding window
* top-k or rising words per interval or window -- ranked once it has ended, and
                            again when late rows change it
* snapshots             -- the running totals after each interval with lines
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions.decode import utf8_text
from tidewater.functions.split import split_space, split_whitespace
from tidewater.functions.time import interval_start, sliding_end_aligned
from tidewater.operators import words
from tidewater.sinks.tables import exists
from tidewater.sources.log import RECORD_ID
from tidewater.streaming.reports import report_intervals

BatchSink = Callable[[DataFrame, int], None]


def _start(df: DataFrame, checkpoint: str, mode: str, sink: BatchSink | None,
           query_name: str | None, trigger: dict | None) -> StreamingQuery:
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if trigger:
        w = w.trigger(**trigger)
    if sink is not None:
        w = w.foreachBatch(sink)
    else:
        w = w.format("memory").queryName(query_name)
    return w.start()


def dedupe_records(records: DataFrame, delay: str | None = None) -> DataFrame:
    """Drop redelivered copies of a record id.

    Without ``delay`` every id is remembered (exact; state grows with the
    log, so use the RocksDB state store). With ``delay`` ids are forgotten
    once the watermark (latest record time minus ``delay``) passes them, and
    records whose time is already behind the watermark are dropped entirely,
    so the delay must exceed both the log's worst lateness and the longest
    gap between a record and its redelivery.
    """
    if delay is None:
        return records.dropDuplicates(RECORD_ID)
    return records.withWatermark("timestamp", delay).dropDuplicatesWithinWatermark(RECORD_ID)


def running_word_count(lines: DataFrame, checkpoint: str, sink: BatchSink | None = None,
                       query_name: str | None = None, mode: str = "complete",
                       trigger: dict | None = None, text: str = "value") -> StreamingQuery:
    """Total of every whitespace-split word since the start; restored from the checkpoint."""
    return _start(words.word_count(lines, text, split_whitespace), checkpoint, mode, sink,
                  query_name, trigger)


def windowed_word_count(lines: DataFrame, checkpoint: str, sink: BatchSink | None = None,
                        query_name: str | None = None, length: str = "6 seconds",
                        slide: str = "4 seconds", ts: str = "received_at",
                        watermark: str | None = None, mode: str = "update",
                        trigger: dict | None = None, text: str = "value") -> StreamingQuery:
    """Sliding word counts per window; with ``watermark`` closed windows leave the state.

    A watermark drops rows later than its delay; without one nothing is
    dropped and window state is kept.
    """
    src = lines.withWatermark(ts, watermark) if watermark else lines
    counts = words.word_count_windowed(src, ts, text, split_whitespace, length, slide)
    return _start(counts, checkpoint, mode, sink, query_name, trigger)


def windowed_distinct_words(lines: DataFrame, checkpoint: str, sink: BatchSink | None = None,
                            query_name: str | None = None, length: str = "6 seconds",
                            slide: str = "4 seconds", ts: str = "received_at",
                            rsd: float = 0.01, watermark: str | None = None,
                            mode: str = "update", trigger: dict | None = None,
                            text: str = "value") -> StreamingQuery:
    """Estimated distinct words per sliding window (HyperLogLog++ state per window)."""
    src = lines.withWatermark(ts, watermark) if watermark else lines
    est = words.distinct_words_per_window(src, ts, text, split_whitespace, length, slide, rsd)
    return _start(est, checkpoint, mode, sink, query_name, trigger)


def per_interval_word_count(records: DataFrame, checkpoint: str, sink: BatchSink | None = None,
                            query_name: str | None = None, length: str = "4 seconds",
                            topic: str = "words", dedupe_delay: str | None = None,
                            mode: str = "update", trigger: dict | None = None,
                            preview_rows: int = 0) -> StreamingQuery:
    """Space-split word counts per interval of record time from a log stream.

    With ``preview_rows`` each non-empty batch's changed counts are previewed
    (most frequent first) before they reach ``sink``.
    """
    if preview_rows and sink is not None:
        from tidewater.sinks.text import with_preview

        sink = with_preview(sink, [F.col("n").desc(), "batch_start", "word"], preview_rows)
    recs = dedupe_records(records.filter(F.col("topic") == topic), dedupe_delay)
    msgs = recs.select("timestamp", utf8_text("value").alias("text"))
    counts = words.word_count_per_interval(msgs, "timestamp", "text", split_space, length)
    return _start(counts, checkpoint, mode, sink, query_name, trigger)


def _counts(text: str, splitter: words.Splitter, window: Column) -> Callable[[DataFrame], DataFrame]:
    """Turns a micro-batch into the counts ``(w, word, n)`` of its words per window."""
    return lambda batch: words.count_words(
        words.tokenize(batch.select(window.alias("w"), text), text, splitter, ["w"], False, "word"), ["w"])


def _log_words(records: DataFrame, topic: str) -> DataFrame:
    recs = dedupe_records(records.filter(F.col("topic") == topic))
    return recs.select("timestamp", utf8_text("value").alias("text"))


def top_words_per_interval(records: DataFrame, checkpoint: str, sink: BatchSink,
                           watermark: str, length: str = "4 seconds", k: int = 10,
                           topic: str = "words", trigger: dict | None = None) -> StreamingQuery:
    """The ``k`` most frequent space-split words of each interval of record time.

    ``sink`` gets ``(batch_start, rank, word, n)`` once records arrive that lie ``watermark``
    beyond the interval's end. Records that come later still count: their interval is ranked
    again, and its new rows replace the earlier ones. Redelivered copies are dropped; the
    ids for that stay in the state, so use the RocksDB state store for a large log.
    """
    def rank(counts: DataFrame) -> DataFrame:
        return words.top_words(counts, ["window_start"], k)

    def named(batch: DataFrame, batch_id: int) -> None:
        sink(batch.withColumnRenamed("window_start", "batch_start"), batch_id)

    return report_intervals(_log_words(records, topic), checkpoint, _counts("text", split_space, F.window("timestamp", length)),
                            rank, named, watermark, trigger=trigger)


def top_words_per_window(lines: DataFrame, checkpoint: str, sink: BatchSink, watermark: str,
                         length: str = "6 seconds", slide: str = "4 seconds", k: int = 10,
                         ts: str = "received_at", text: str = "value",
                         trigger: dict | None = None) -> StreamingQuery:
    """The ``k`` most frequent whitespace-split words of each sliding window, ranked once lines
    arrive that lie ``watermark`` beyond its end, and again whenever later lines change it;
    ``sink`` gets ``(window_start, window_end, rank, word, n)``."""
    return report_intervals(lines, checkpoint, _counts(text, split_whitespace, sliding_end_aligned(ts, length, slide)),
                            lambda counts: words.top_words(counts, ["window_start", "window_end"], k),
                            sink, watermark, trigger=trigger)


def trending_words(records: DataFrame, checkpoint: str, sink: BatchSink, delay: str = "0 seconds",
                   length: str = "10 minutes", k: int = 10, topic: str = "words",
                   trigger: dict | None = None) -> StreamingQuery:
    """The ``k`` words of each interval whose use has risen most since the interval before.

    ``sink`` gets ``(interval_start, rank, word, n, before, surge)`` once the interval has ended.
    Late records lead to new rows for their interval and the next one, which replace the
    earlier ones. An interval in which no word rises has one row with only its start, as late
    records may take away what was reported before.
    """
    def rank(counts: DataFrame) -> DataFrame:
        rising = words.rising_words(counts, length, k, "window_start")
        return counts.select("window_start").distinct().join(rising, "window_start", "left")

    def named(batch: DataFrame, batch_id: int) -> None:
        sink(batch.withColumnRenamed("window_start", "interval_start"), batch_id)

    return report_intervals(_log_words(records, topic), checkpoint, _counts("text", split_space, F.window("timestamp", length)),
                            rank, named, delay, reach=length, trigger=trigger)


def per_trigger_word_count(lines: DataFrame, checkpoint: str, sink: BatchSink,
                           text: str = "value", splitter: str = "space",
                           trigger: dict | None = None) -> StreamingQuery:
    """Word counts of each micro-batch on its own, forgotten after it (no state).

    ``sink`` receives ``(word, n)`` for every non-empty batch with its id. Give
    ``trigger={"processingTime": "4 seconds"}`` for a fixed cadence; for
    counts that do not depend on arrival timing use
    :func:`per_interval_word_count`.
    """
    split = words.SPLITTERS[splitter]

    def each(batch: DataFrame, batch_id: int) -> None:
        counts = words.word_count(batch, text, split).persist()
        try:
            if not counts.isEmpty():
                sink(counts, batch_id)
        finally:
            counts.unpersist()

    return _start(lines, checkpoint, "append", each, None, trigger)


def running_snapshots(lines: DataFrame, checkpoint: str, on_snapshot: BatchSink,
                      length: str = "2 seconds", ts: str = "received_at", text: str = "value",
                      trigger: dict | None = None) -> StreamingQuery:
    """After each interval with lines, hand ``on_snapshot`` every word's total so far.

    ``on_snapshot`` receives ``(batch_start, word, n)`` rows for all intervals of a micro-batch.
    An interval that goes on in the next one gets a new snapshot there, which replaces the
    first. Lines from before the last interval count in that one, so no line is lost.
    The totals after each micro-batch stay in the checkpoint folder, where the next one and a
    restart find them.
    """
    totals = f"{checkpoint}/totals"
    done: list[int] = []  # the last micro-batch that had lines

    def emit(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.select(ts, text).persist()
        before = None
        try:
            if batch.isEmpty():
                return
            if not done and exists(spark, totals):
                last = spark.read.parquet(totals).where(F.col("batch") < batch_id).agg(F.max("batch")).first()[0]
                done.extend([] if last is None else [last])
            fresh = batch
            if done:
                # Totals only grow, so rows that an interrupted attempt left behind never win.
                before = (spark.read.parquet(totals).where(F.col("batch") == done[-1])
                          .groupBy("word").agg(F.max("n").alias("n")).persist())
                # The row without a word holds the time of the last interval.
                since = before.where("word is null").first()["n"]
                fresh = batch.withColumn(ts, F.greatest(ts, F.timestamp_micros(F.lit(since))))
            snapshots = words.running_snapshots(fresh, ts, text, split_whitespace, length,
                                                before if before is None else before.where("word is not null")).persist()
            try:
                on_snapshot(snapshots, batch_id)
                latest = fresh.select(F.max(F.unix_micros(interval_start(ts, length)))).first()[0]
                mark = spark.range(1).select(F.lit(None).cast("string").alias("word"), F.lit(latest).alias("n"))
                (snapshots.where(F.unix_micros("batch_start") == latest).select("word", "n").unionByName(mark)
                 .withColumn("batch", F.lit(batch_id).cast("long")).write.mode("append").partitionBy("batch").parquet(totals))
            finally:
                snapshots.unpersist()
            done.append(batch_id)
        finally:
            batch.unpersist()
            if before is not None:
                before.unpersist()

    return _start(lines, checkpoint, "append", emit, None, trigger)
