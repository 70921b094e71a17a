"""Queries profiling the message log itself: landing, decoding, partitions, gaps, replays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import histories
from tidewater.operators import log_profile as lp
from tidewater.plans.tables import MESSAGE_LOG, table
from tidewater.sources.log import LOG_COLUMNS, decode_records, distinct_records, topic_records


def _log(spark, folder):
    return table(spark, folder, MESSAGE_LOG)


def land_topic_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Every retained record of all topics once, bytes and times as delivered."""
    return distinct_records(_log(spark, folder)).select(*LOG_COLUMNS)


def compact_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Every keyed topic as a table: the latest record of each message key that isn't deleted."""
    return histories.latest_records(_log(spark, folder).select("topic", "partition", "offset", "key", "value", "timestamp"))


def source_sessions(spark: SparkSession, folder: str, gap: str = "60 seconds") -> DataFrame:
    """When each producer of the words topic was active, by silences of ``gap`` or more."""
    keyed = topic_records(_log(spark, folder), "words").where("key is not null")
    return histories.sessions(distinct_records(keyed.select("topic", "partition", "offset", "key", "timestamp")), gap=gap)


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's key and value as repaired UTF-8 text."""
    return decode_records(distinct_records(_log(spark, folder)))


def partition_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per partition: distinct records, deliveries, tombstones and payload bytes."""
    return lp.partition_profile(_log(spark, folder))


def topic_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic and minute of record time: records, payload bytes and unkeyed records."""
    return lp.topic_throughput(_log(spark, folder))


def offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Holes between consecutive offsets present in each partition."""
    return lp.offset_gaps(_log(spark, folder))


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Records delivered more than once, with their number of copies."""
    return lp.duplicate_deliveries(_log(spark, folder))


def late_arrivals(spark: SparkSession, folder: str, threshold: str = "10 seconds") -> DataFrame:
    """Records stamped more than ``threshold`` before an earlier offset of their partition."""
    return lp.late_arrivals(_log(spark, folder), threshold)


def approx_distinct_keys_per_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Per partition: records, unkeyed records, distinct keys and the top key's share."""
    return lp.key_skew_profile(_log(spark, folder))


def offset_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Per partition: the half-open range of offsets present and their number."""
    return lp.offset_ranges(_log(spark, folder))


def batch_offset_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Per 2-second batch of record time and partition: the offset range consumed."""
    return lp.batch_offset_ranges(_log(spark, folder))


LOG_IDS = 'SELECT DISTINCT topic, "partition", "offset" FROM message_log'

PARTITION_PROFILE_SQL = """
WITH r AS (SELECT topic, "partition", "offset", count(*) AS copies,
                  bool_or(value IS NULL) AS is_null,
                  max(coalesce(octet_length(value), 0)) AS bytes
           FROM message_log GROUP BY ALL)
SELECT topic, "partition", count(*) AS records, CAST(sum(copies) AS BIGINT) AS deliveries,
       count(*) FILTER (WHERE is_null) AS null_values, CAST(sum(bytes) AS BIGINT) AS value_bytes
FROM r GROUP BY ALL
"""

TOPIC_THROUGHPUT_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM message_log)
SELECT topic, make_timestamp((epoch_us("timestamp") // 60000000) * 60000000) AS minute_start,
       count(*) AS records, CAST(sum(coalesce(octet_length(value), 0)) AS BIGINT) AS value_bytes,
       count(*) FILTER (WHERE "key" IS NULL) AS keys_null
FROM r GROUP BY ALL
"""

OFFSET_GAPS_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset" FROM message_log),
     l AS (SELECT topic, "partition", "offset",
                  lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev
           FROM d)
SELECT topic, "partition", prev + 1 AS gap_from, "offset" AS gap_until,
       "offset" - prev - 1 AS missing
FROM l WHERE prev IS NOT NULL AND "offset" > prev + 1
"""

DUPLICATE_DELIVERIES_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies FROM message_log
GROUP BY ALL HAVING count(*) > 1
"""

LATE_ARRIVALS_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM message_log),
     p AS (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM r)
SELECT topic, "partition", "offset", make_timestamp(epoch_us("timestamp")) AS "timestamp",
       make_timestamp(epoch_us(prior_max)) AS prior_max,
       epoch_us(prior_max) - epoch_us("timestamp") AS lateness_us
FROM p WHERE epoch_us(prior_max) - epoch_us("timestamp") > 10000000
"""

APPROX_DISTINCT_KEYS_PER_PARTITION_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "key" FROM message_log),
     k AS (SELECT topic, "partition", "key", count(*) AS cnt FROM r GROUP BY ALL)
SELECT topic, "partition", CAST(sum(cnt) AS BIGINT) AS records,
       CAST(coalesce(sum(cnt) FILTER (WHERE "key" IS NULL), 0) AS BIGINT) AS null_keys,
       CAST(count("key") AS DOUBLE) AS distinct_keys_estimate,
       coalesce(max(cnt) FILTER (WHERE "key" IS NOT NULL), 0) / sum(cnt) AS top_key_share
FROM k GROUP BY ALL
"""

OFFSET_RANGES_SQL = """
SELECT topic, "partition", min("offset") AS from_offset, max("offset") + 1 AS until_offset,
       count(DISTINCT "offset") AS n
FROM message_log GROUP BY ALL
"""

BATCH_OFFSET_RANGES_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM message_log)
SELECT make_timestamp((epoch_us("timestamp") // 2000000) * 2000000) AS batch_start,
       topic, "partition", min("offset") AS from_offset, max("offset") + 1 AS until_offset,
       count(*) AS n
FROM r GROUP BY ALL
"""

LAND_TOPIC_RAW_SQL = """
SELECT DISTINCT topic, "partition", "offset", "key", value,
       make_timestamp(epoch_us("timestamp")) AS "timestamp", timestampType
FROM message_log
"""
