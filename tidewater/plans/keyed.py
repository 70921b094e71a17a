"""Queries over keyed integer pairs ``keyed_pairs(pair_id, split_id, k, v)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import keyed
from tidewater.operators.lines import arrow_lines
from tidewater.operators.folding import Fold, credit_fold, fold_batches
from tidewater.plans.tables import KEYED_PAIRS, KEYED_STREAM, table


def _pairs(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, KEYED_PAIRS)


def scan_collection(spark: SparkSession, folder: str, n: int = 2) -> DataFrame:
    """The pairs in pair_id order cut into ``n`` contiguous slices of near-equal size."""
    pairs = _pairs(spark, folder).select("pair_id", "k", "v")
    return keyed.slice_by_position(pairs, "pair_id", n).select("pair_id", "slice_id", "k", "v")


def keyed_state_fold(spark: SparkSession, folder: str, fold: Fold = credit_fold) -> DataFrame:
    """Each key's state after folding in its values, one 2-second batch of arrivals after the other.

    By default the state is a credit: the running total, forgotten once it falls below zero.
    """
    return fold_batches(table(spark, folder, KEYED_STREAM), "k", "v", "received_at", fold)


def sliding_sum_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Per key and 6-second window ending on a multiple of 4 seconds: the sum and number of its values."""
    return keyed.sliding_sum_by_key(table(spark, folder, KEYED_STREAM), "received_at", "k", "v", "6 seconds", "4 seconds")


def project_scale(spark: SparkSession, folder: str, factor: int = 10) -> DataFrame:
    """Each value times ``factor`` (BIGINT, overflow is an error)."""
    return keyed.scale(_pairs(spark, folder), factor)


def sum_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Per key: the sum of its values and their number."""
    return keyed.sum_by_key(_pairs(spark, folder))


def two_level_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Per key: the largest value of each input slice floored at zero, summed over slices."""
    return keyed.two_level_aggregate(_pairs(spark, folder), "split_id")


def sum_count_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Per key: a mergeable (sum, count) of its non-null values."""
    return keyed.sum_count_by_key(_pairs(spark, folder))


def truncated_mean_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Per key: sum div count, truncated toward zero, as a double."""
    return keyed.truncated_mean_by_key(_pairs(spark, folder))


def mean_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Per key: the arithmetic mean of its values."""
    return keyed.mean_by_key(_pairs(spark, folder))


def collect_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Per key: all non-null values sorted, duplicates kept, and the row count."""
    return keyed.collect_by_key(_pairs(spark, folder))


def sink_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per key: the truncated mean printed as ``k===》mean``."""
    return arrow_lines(keyed.truncated_mean_by_key(_pairs(spark, folder)))


SUM_BY_KEY_SQL = """
SELECT k, CAST(sum(v) AS BIGINT) AS total, count(v) AS n FROM keyed_pairs GROUP BY k
"""

TWO_LEVEL_AGGREGATE_SQL = """
SELECT k, CAST(sum(m) AS BIGINT) AS total FROM (
  SELECT k, split_id, greatest(0, max(v)) AS m FROM keyed_pairs
  WHERE v IS NOT NULL GROUP BY k, split_id) GROUP BY k
"""

SUM_COUNT_BY_KEY_SQL = """
SELECT k, CAST(sum(v) AS BIGINT) AS s, count(v) AS c FROM keyed_pairs
WHERE v IS NOT NULL GROUP BY k
"""

TRUNCATED_MEAN_BY_KEY_SQL = """
SELECT k, CAST(CAST(sum(v) AS BIGINT) // count(v) AS DOUBLE) AS mean FROM keyed_pairs
WHERE v IS NOT NULL GROUP BY k
"""

MEAN_BY_KEY_SQL = """
SELECT k, CAST(sum(v) AS DOUBLE) / count(v) AS mean FROM keyed_pairs
WHERE v IS NOT NULL GROUP BY k
"""

COLLECT_BY_KEY_SQL = """
SELECT k, coalesce(list(v ORDER BY v) FILTER (WHERE v IS NOT NULL), []) AS vals,
       count(*) AS n FROM keyed_pairs GROUP BY k
"""

PROJECT_SCALE_SQL = """
SELECT pair_id, CAST(v AS BIGINT) * 10 AS v_scaled FROM keyed_pairs
"""

SCAN_COLLECTION_SQL = """
WITH o AS (SELECT pair_id, k, v, row_number() OVER (ORDER BY pair_id) - 1 AS pos,
                  count(*) OVER () AS total FROM keyed_pairs)
SELECT pair_id, CAST(((pos + 1) * 2 - 1) // total AS INTEGER) AS slice_id, k, v FROM o
"""
