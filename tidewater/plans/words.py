"""Word counts over the ``words`` topic of the message log and over socket lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.decode import utf8_text
from tidewater.functions.split import split_space, split_whitespace
from tidewater.operators import offsets as off
from tidewater.operators import words
from tidewater.plans.tables import (CONSUMER_OFFSETS, MESSAGE_LOG, RETENTION_MARKS,
                                    SOCKET_LINES, table)
from tidewater.sources.log import distinct_records, topic_records

WORDS_TOPIC = "words"
# Batch interval of the log word counts, and of the socket line jobs.
LOG_BATCH = "4 seconds"
LINE_BATCH = "2 seconds"
# Sliding window of the socket word count: length and slide.
WINDOW_LENGTH = "6 seconds"
WINDOW_SLIDE = "4 seconds"
WC_GROUP = "wc-receiver"
# Intervals between which the use of words is compared.
TREND = "10 minutes"
# Text that one task of the word index takes.
INDEX_TASK_BYTES = 16 << 20


def word_messages(log: DataFrame, topic: str = WORDS_TOPIC, deduplicated: bool = False
                  ) -> DataFrame:
    """Distinct records of the topic with ``text`` decoded: partition, offset, timestamp, text.

    ``deduplicated=True`` skips dropping redelivered copies, for a log that is
    already free of them (a landed raw table), and with it a full shuffle.
    """
    rec = topic_records(log, topic).select("topic", "partition", "offset", "timestamp", "value")
    if not deduplicated:
        rec = distinct_records(rec)
    return rec.select("partition", "offset", "timestamp", utf8_text("value").alias("text"))


def _log(spark, folder):
    return table(spark, folder, MESSAGE_LOG)


def _lines(spark, folder):
    return table(spark, folder, SOCKET_LINES)


def word_count_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Per 4-second batch of record time, space-split word counts; counts restart every batch."""
    return words.word_count_per_interval(word_messages(_log(spark, folder)), "timestamp", "text",
                                         split_space, LOG_BATCH)


def word_count_consumer_group(spark: SparkSession, folder: str, group: str = WC_GROUP) -> DataFrame:
    """Per-batch word counts of what a consumer group reads from its stored positions.

    Partitions with no stored position, or one that retention has passed,
    start at the log end (nothing is read from them).
    """
    log = _log(spark, folder)
    starts = off.start_offsets(table(spark, folder, CONSUMER_OFFSETS),
                               table(spark, folder, RETENTION_MARKS), group, WORDS_TOPIC,
                               on_expired="skip")
    read = off.read_from(log.select("topic", "partition", "offset", "timestamp", "value"),
                         starts, WORDS_TOPIC, on_missing="skip")
    msgs = read.select("timestamp", utf8_text("value").alias("text"))
    return words.word_count_per_interval(msgs, "timestamp", "text", split_space, LOG_BATCH)


def word_count_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Space-split word counts over all retained records of the topic, as one batch."""
    return words.word_count(word_messages(_log(spark, folder)), "text", split_space)


def tokenize_space(spark: SparkSession, folder: str) -> DataFrame:
    """One row per space-split token of each words message, with its position."""
    msgs = word_messages(_log(spark, folder))
    return words.tokenize(msgs, "text", split_space, ["partition", "offset"])


def tokenize_whitespace(spark: SparkSession, folder: str) -> DataFrame:
    """One row per whitespace-split token of each socket line, with its position."""
    return words.tokenize(_lines(spark, folder), "value", split_whitespace, ["seq"])


def word_count_running(spark: SparkSession, folder: str) -> DataFrame:
    """Total occurrences of every whitespace-split word over the whole line stream."""
    return words.word_count(_lines(spark, folder), "value", split_whitespace)


def word_count_running_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Running totals of every word seen so far, after each non-empty 2-second batch."""
    return words.running_snapshots(_lines(spark, folder), "received_at", "value",
                                   split_whitespace, LINE_BATCH)


def word_count_windowed(spark: SparkSession, folder: str) -> DataFrame:
    """Whitespace-split word counts over 6-second windows ending on multiples of 4 seconds."""
    return words.word_count_windowed(_lines(spark, folder), "received_at", "value",
                                     split_whitespace, WINDOW_LENGTH, WINDOW_SLIDE)


def top_words_per_batch(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ten most frequent words of each 4-second batch of the words topic."""
    return words.top_words(word_count_per_batch(spark, folder), ["batch_start"], k)


def top_words_per_window(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ten most frequent words of each sliding window of socket lines."""
    return words.top_words(word_count_windowed(spark, folder), ["window_start", "window_end"], k)


def trending_words(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ten words of each 10 minutes of the words topic whose use has risen most since the 10 minutes before."""
    counts = words.word_count_per_interval(word_messages(_log(spark, folder)), "timestamp", "text", split_space, TREND)
    return words.rising_words(counts.withColumnRenamed("batch_start", "interval_start"), TREND, k)


def word_index(spark: SparkSession, folder: str) -> DataFrame:
    """A search index of the words topic: the records of each partition that hold a word."""
    log = _log(spark, folder)
    size = topic_records(log, WORDS_TOPIC).agg(F.sum(F.octet_length("value"))).first()[0] or 0
    return words.index_words(word_messages(log), "text", split_space, tasks=size // INDEX_TASK_BYTES + 1)


def approx_distinct_words_per_window(spark: SparkSession, folder: str,
                                     rsd: float | None = None) -> DataFrame:
    """Distinct whitespace-split words per sliding window of socket lines.

    Exact unless ``rsd`` asks for a HyperLogLog++ estimate; on small windows an
    estimate can miss by one, which exceeds a few percent of a tiny count.
    """
    return words.distinct_words_per_window(_lines(spark, folder), "received_at", "value",
                                           split_whitespace, WINDOW_LENGTH, WINDOW_SLIDE, rsd)


def approx_heavy_words(spark: SparkSession, folder: str, share: float = 0.001) -> DataFrame:
    """Words making up at least ``share`` of all tokens of the words topic, with counts.

    Counts are exact (a partial-aggregated group by word); the total comes
    from a scalar subquery over the same counts, so nothing is paired up.
    """
    counts = word_count_batch(spark, folder)
    total = counts.select(F.sum("n")).scalar()
    return (counts.filter(F.col("n") >= F.lit(share) * total)
            .select("word", F.col("n").cast("double").alias("est_n")))


WORD_COUNT_RUNNING_SQL = r"""
WITH t AS (
  SELECT CASE WHEN value = '' THEN [''] 
              WHEN regexp_replace(value, '[ \t\n\x0B\f\r]+$', '') = '' THEN []
              ELSE regexp_split_to_array(regexp_replace(value, '[ \t\n\x0B\f\r]+$', ''),
                                         '[ \t\n\x0B\f\r]+') END AS toks
  FROM socket_lines)
SELECT word, count(*) AS n FROM (SELECT unnest(toks) AS word FROM t) GROUP BY word
"""
