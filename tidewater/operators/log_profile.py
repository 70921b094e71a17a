"""Profiles of a message log: per partition, per topic and minute, gaps, replays, lateness.

Counts of distinct records run as two aggregates: first on the record id
``(topic, partition, offset)``, which folds redelivered copies (map-side first,
then on an evenly spread shuffle key), then on the coarse group, which only
sees pre-aggregated rows. No step sends a whole log partition to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.time import interval_start
from tidewater.operators import ordered
from tidewater.sources.log import RECORD_ID, distinct_records


def _per_record(log: DataFrame, *aggs) -> DataFrame:
    return log.groupBy(*RECORD_ID).agg(F.count(F.lit(1)).alias("copies"), *aggs)


def partition_profile(log: DataFrame) -> DataFrame:
    """Per (topic, partition): records, deliveries, null values and value bytes."""
    rec = _per_record(log, F.first(F.col("value").isNull()).alias("is_null"),
                      F.first(F.coalesce(F.octet_length("value"), F.lit(0))).alias("bytes"))
    return rec.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("copies").alias("deliveries"),
        F.count(F.when(F.col("is_null"), 1)).alias("null_values"),
        F.sum(F.col("bytes").cast("long")).alias("value_bytes"))


def topic_throughput(log: DataFrame, length: str = "1 minute") -> DataFrame:
    """Per (topic, minute of record time): records, value bytes and null keys."""
    rec = distinct_records(log.select(
        *RECORD_ID, "timestamp", F.col("key").isNull().alias("no_key"),
        F.coalesce(F.octet_length("value"), F.lit(0)).cast("long").alias("bytes")))
    return (rec.groupBy("topic", interval_start("timestamp", length).alias("minute_start"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.sum("bytes").alias("value_bytes"),
                 F.count(F.when(F.col("no_key"), 1)).alias("keys_null")))


def duplicate_deliveries(log: DataFrame) -> DataFrame:
    """Record ids delivered more than once, with their number of copies."""
    return (log.groupBy(*RECORD_ID).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


def offset_ranges(log: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Half-open ``[from_offset, until_offset)`` and distinct count per topic partition."""
    keys = group_cols or ["topic", "partition"]
    ids = log.select(*keys, "offset").distinct()
    return ids.groupBy(*keys).agg(F.min("offset").alias("from_offset"),
                                  (F.max("offset") + 1).alias("until_offset"),
                                  F.count(F.lit(1)).alias("n"))


def batch_offset_ranges(log: DataFrame, length: str = "2 seconds") -> DataFrame:
    """The offset range each epoch-aligned batch of record time consumed, per partition."""
    rec = distinct_records(log.select(*RECORD_ID, "timestamp"))
    return (rec.withColumn("batch_start", interval_start("timestamp", length))
            .groupBy("batch_start", "topic", "partition")
            .agg(F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset"),
                 F.count(F.lit(1)).alias("n")))


def offset_gaps(log: DataFrame, block_size: int = ordered.DEFAULT_BLOCK) -> DataFrame:
    """Holes ``[gap_from, gap_until)`` between consecutive present offsets of a partition.

    Offsets are made distinct first (a partial aggregate collapses copies
    before the shuffle), so a heavily redelivered record cannot crowd one
    window partition.
    """
    ids = log.select("topic", "partition", "offset").distinct()
    pairs = ordered.successor_gaps(ids, "offset", ["topic", "partition"], block_size)
    return pairs.select("topic", "partition", (F.col("prev") + 1).alias("gap_from"),
                        F.col("next").alias("gap_until"),
                        (F.col("next") - F.col("prev") - 1).alias("missing"))


def late_arrivals(log: DataFrame, threshold: str = "10 seconds",
                  block_size: int = ordered.DEFAULT_BLOCK) -> DataFrame:
    """Records whose time lies more than ``threshold`` behind the latest earlier offset."""
    from tidewater.functions.time import micros

    limit_us = micros(threshold)
    rec = distinct_records(log.select(*RECORD_ID, "timestamp"))
    pm = ordered.prior_max(rec, "timestamp", "offset", ["topic", "partition"], block_size)
    lateness = F.unix_micros("prior_max") - F.unix_micros("timestamp")
    return (pm.withColumn("lateness_us", lateness)
            .filter(F.col("lateness_us") > F.lit(limit_us))
            .select(*RECORD_ID, "timestamp", "prior_max", "lateness_us"))


def key_skew_profile(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per partition: records, null keys, distinct keys and the top key's share.

    Works from per-(partition, key) counts, which a partial aggregate builds
    before the shuffle, so a hot key costs one row per split. The distinct
    count is exact here (one row per key group) and well within ``rsd``.
    """
    rec = distinct_records(log.select(*RECORD_ID, "key"))
    per_key = rec.groupBy("topic", "partition", "key").agg(F.count(F.lit(1)).alias("cnt"))
    return per_key.groupBy("topic", "partition").agg(
        F.sum("cnt").alias("records"),
        F.coalesce(F.sum(F.when(F.col("key").isNull(), F.col("cnt"))), F.lit(0)).alias("null_keys"),
        F.count("key").cast("double").alias("distinct_keys_estimate"),
        F.coalesce(F.max(F.when(F.col("key").isNotNull(), F.col("cnt"))), F.lit(0)).alias("_top"),
    ).select("topic", "partition", "records", "null_keys", "distinct_keys_estimate",
             (F.col("_top") / F.col("records")).alias("top_key_share"))
