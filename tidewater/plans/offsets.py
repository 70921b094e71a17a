"""Queries over stored read positions: loading, clamping, resuming, committing, lag."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.time import interval_start
from tidewater.operators import offsets as off
from tidewater.plans.tables import CONSUMER_OFFSETS, MESSAGE_LOG, RETENTION_MARKS, table

ORDERS_TOPIC = "orders"
UPSERT_GROUP = "order-upsert"
COUNT_GROUP = "order-count"
COUNT_BATCH = "2 seconds"


def _t(spark, folder):
    return (table(spark, folder, MESSAGE_LOG), table(spark, folder, CONSUMER_OFFSETS),
            table(spark, folder, RETENTION_MARKS))


def offset_load(spark: SparkSession, folder: str, group: str = UPSERT_GROUP,
                topics: tuple[str, ...] = (ORDERS_TOPIC,)) -> DataFrame:
    """A group's stored positions for a topic set, as stored."""
    return off.load_positions(table(spark, folder, CONSUMER_OFFSETS), group, list(topics))


def offset_clamp(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored position raised to its partition's earliest retained offset."""
    return off.clamp_positions(table(spark, folder, CONSUMER_OFFSETS),
                               table(spark, folder, RETENTION_MARKS))


def reader_start_positions(spark: SparkSession, folder: str, unstored: int = -2) -> DataFrame:
    """For every consumer group the start positions with which its log reader opens after a restart."""
    log, offsets, marks = _t(spark, folder)
    return off.start_documents(log, offsets, marks, unstored)


def rewind_group_to_time(spark: SparkSession, folder: str, group: str = UPSERT_GROUP,
                         moment: datetime = datetime(2026, 3, 2, 3, tzinfo=timezone.utc)) -> DataFrame:
    """Positions from which a group reads everything since a moment again, as after a faulty release."""
    return off.rewind(*_t(spark, folder), group, moment)


def resume_positions(spark: SparkSession, folder: str, group: str = UPSERT_GROUP,
                     topic: str = ORDERS_TOPIC) -> DataFrame:
    """Where a restarted reader of ``group`` begins in each partition of ``topic``."""
    log, offsets, marks = _t(spark, folder)
    return off.resume_positions(log, offsets, marks, group, topic)


def _records_out(df: DataFrame) -> DataFrame:
    return df.select("partition", "offset", "key", "value", "timestamp")


def stream_from_offsets(spark: SparkSession, folder: str, group: str = COUNT_GROUP,
                        topic: str = ORDERS_TOPIC) -> DataFrame:
    """Records of the partitions a group has stored, each from its stored offset."""
    log, offsets, marks = _t(spark, folder)
    return _records_out(off.stream_from_offsets(log, offsets, marks, group, topic))


def stream_resume(spark: SparkSession, folder: str, group: str = UPSERT_GROUP,
                  topic: str = ORDERS_TOPIC, clamp: bool = True) -> DataFrame:
    """Records a restarted reader consumes, stored partitions from their clamped position."""
    log, offsets, marks = _t(spark, folder)
    return _records_out(off.stream_resume(log, offsets, marks, group, topic, clamp))


def offset_commit(spark: SparkSession, folder: str, group: str = COUNT_GROUP,
                  topic: str = ORDERS_TOPIC) -> DataFrame:
    """The whole offset table after reading ``topic`` to its end and committing for ``group``."""
    log, offsets, _ = _t(spark, folder)
    return off.commit_after_read(log, offsets, group, topic)


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored position: how far it trails the log end and how much is unread."""
    return off.consumer_lag(*_t(spark, folder))


def catchup_batches(spark: SparkSession, folder: str, group: str = UPSERT_GROUP,
                    topic: str = ORDERS_TOPIC, max_per_partition: int = 1000) -> DataFrame:
    """The batches of a restart that reads at most M records per partition per trigger."""
    log, offsets, marks = _t(spark, folder)
    return off.catchup_batches(log, offsets, marks, group, topic, max_per_partition)


def resumable_count(spark: SparkSession, folder: str, group: str = COUNT_GROUP,
                    topic: str = ORDERS_TOPIC) -> DataFrame:
    """Records per non-empty 2-second batch of what ``group`` reads from its stored offsets.

    A stored position that retention has passed is an error, not a skip.
    """
    log, offsets, marks = _t(spark, folder)
    read = off.stream_resume(log.select("topic", "partition", "offset", "timestamp"),
                             offsets, marks, group, topic, clamp=False)
    return (read.groupBy(interval_start("timestamp", COUNT_BATCH).alias("batch_start"))
            .agg(F.count(F.lit(1)).alias("n")))


OFFSET_LOAD_SQL = """
SELECT DISTINCT topic, "partition", next_offset FROM consumer_offsets
WHERE group_id = 'order-upsert' AND topic IN ('orders')
"""

OFFSET_CLAMP_SQL = """
SELECT o.group_id, o.topic, o."partition", o.next_offset AS stored,
       greatest(o.next_offset, coalesce(m.earliest_offset, o.next_offset)) AS next_offset,
       coalesce(m.earliest_offset > o.next_offset, false) AS clamped
FROM (SELECT DISTINCT * FROM consumer_offsets) o
LEFT JOIN (SELECT DISTINCT * FROM retention_marks) m USING (topic, "partition")
"""

RESUME_POSITIONS_SQL = """
WITH p AS (SELECT topic, "partition", min("offset") AS first_offset FROM message_log
           WHERE topic = 'orders' GROUP BY ALL),
     s AS (SELECT DISTINCT topic, "partition", next_offset FROM consumer_offsets
           WHERE group_id = 'order-upsert'),
     m AS (SELECT DISTINCT * FROM retention_marks)
SELECT p.topic, p."partition",
       CASE WHEN s.next_offset IS NOT NULL
            THEN greatest(s.next_offset, coalesce(m.earliest_offset, s.next_offset))
            ELSE coalesce(m.earliest_offset, p.first_offset) END AS start_offset,
       CASE WHEN s.next_offset IS NULL THEN 'earliest'
            WHEN m.earliest_offset > s.next_offset THEN 'clamped' ELSE 'stored' END AS source
FROM p LEFT JOIN s USING (topic, "partition") LEFT JOIN m USING (topic, "partition")
"""

STREAM_FROM_OFFSETS_SQL = """
WITH s AS (SELECT DISTINCT topic, "partition", next_offset FROM consumer_offsets
           WHERE group_id = 'order-count' AND topic = 'orders')
SELECT DISTINCT l."partition", l."offset", l."key", l.value,
       make_timestamp(epoch_us(l."timestamp")) AS "timestamp"
FROM message_log l JOIN s USING (topic, "partition")
WHERE l."offset" >= s.next_offset
"""

STREAM_RESUME_SQL = """
WITH s AS (SELECT DISTINCT topic, "partition", next_offset FROM consumer_offsets
           WHERE group_id = 'order-upsert' AND topic = 'orders'),
     m AS (SELECT DISTINCT * FROM retention_marks)
SELECT DISTINCT l."partition", l."offset", l."key", l.value,
       make_timestamp(epoch_us(l."timestamp")) AS "timestamp"
FROM message_log l LEFT JOIN s USING (topic, "partition") LEFT JOIN m USING (topic, "partition")
WHERE l.topic = 'orders'
  AND (s.next_offset IS NULL
       OR l."offset" >= greatest(s.next_offset, coalesce(m.earliest_offset, s.next_offset)))
"""

OFFSET_COMMIT_SQL = """
WITH o AS (SELECT DISTINCT * FROM consumer_offsets),
     s AS (SELECT topic, "partition", next_offset FROM o
           WHERE group_id = 'order-count' AND topic = 'orders'),
     c AS (SELECT 'order-count' AS group_id, l.topic, l."partition",
                  max(l."offset") + 1 AS next_offset
           FROM message_log l LEFT JOIN s USING (topic, "partition")
           WHERE l.topic = 'orders' AND (s.next_offset IS NULL OR l."offset" >= s.next_offset)
           GROUP BY ALL)
SELECT group_id, topic, "partition", next_offset FROM o
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.group_id = o.group_id AND c.topic = o.topic
                  AND c."partition" = o."partition")
UNION ALL SELECT group_id, topic, "partition", next_offset FROM c
"""

CONSUMER_LAG_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset" FROM message_log),
     e AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM d GROUP BY ALL),
     m AS (SELECT DISTINCT * FROM retention_marks),
     o AS (SELECT g.group_id, g.topic, g."partition",
                  greatest(g.next_offset, coalesce(m.earliest_offset, g.next_offset)) AS position,
                  coalesce(g.next_offset < m.earliest_offset, false) AS expired
           FROM (SELECT DISTINCT * FROM consumer_offsets) g LEFT JOIN m USING (topic, "partition"))
SELECT o.group_id, o.topic, o."partition", o.position, e.end_offset,
       greatest(e.end_offset - o.position, 0) AS lag_offsets,
       (SELECT count(*) FROM d WHERE d.topic = o.topic AND d."partition" = o."partition"
          AND d."offset" >= o.position) AS unread,
       o.expired
FROM o JOIN e USING (topic, "partition")
"""

CATCHUP_BATCHES_SQL = """
WITH s AS (SELECT DISTINCT topic, "partition", next_offset FROM consumer_offsets
           WHERE group_id = 'order-upsert' AND topic = 'orders'),
     m AS (SELECT DISTINCT * FROM retention_marks),
     r AS (SELECT DISTINCT l."partition", l."offset"
           FROM message_log l LEFT JOIN s USING (topic, "partition")
           LEFT JOIN m USING (topic, "partition")
           WHERE l.topic = 'orders'
             AND (s.next_offset IS NULL
                  OR l."offset" >= greatest(s.next_offset, coalesce(m.earliest_offset, s.next_offset)))),
     n AS (SELECT *, row_number() OVER (PARTITION BY "partition" ORDER BY "offset") - 1 AS i FROM r)
SELECT i // 1000 AS batch, "partition", min("offset") AS from_offset,
       max("offset") + 1 AS until_offset, count(*) AS n
FROM n GROUP BY ALL
"""

RESUMABLE_COUNT_SQL = """
WITH s AS (SELECT DISTINCT topic, "partition", next_offset FROM consumer_offsets
           WHERE group_id = 'order-count' AND topic = 'orders'),
     r AS (SELECT DISTINCT l."partition", l."offset", l."timestamp"
           FROM message_log l LEFT JOIN s USING (topic, "partition")
           WHERE l.topic = 'orders' AND (s.next_offset IS NULL OR l."offset" >= s.next_offset))
SELECT make_timestamp((epoch_us("timestamp") // 2000000) * 2000000) AS batch_start,
       count(*) AS n
FROM r GROUP BY ALL
"""
