"""Read positions of consumer groups over a message log.

Positions live in an offset table ``(group_id, topic, partition, next_offset)``
where ``next_offset`` is the next offset to read (the exclusive end of what was
consumed). Retention marks ``(topic, partition, earliest_offset)`` say where a
partition's retained data begins. Both are control tables: one row per group
and partition. Where they meet the log they are broadcast after a row-count
check, so the log is never shuffled for them; joins among control tables
alone are left to the planner.

A stored position can be unusable because retention moved past it. What to do
is a policy of the reader:

* ``clamp``  -- raise it to the earliest retained offset
* ``fail``   -- stop with an error before anything is read or committed
* ``skip``   -- treat the partition as having no position

A partition without a usable position is read from its first retained record
(``earliest``) or not at all (``skip``, as a reader starting at the log end).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators import ordered
from tidewater.session import broadcast_if_small
from tidewater.sources.log import distinct_records, topic_records

OFFSET_KEY = ["group_id", "topic", "partition"]


def fail_when(df: DataFrame, condition: Column, message: str) -> DataFrame:
    """Keep ``df`` but raise ``message`` if any row meets ``condition``.

    The check is a filter, so the optimizer cannot prune it away.
    """
    return df.filter(F.when(condition, F.raise_error(F.lit(message))).otherwise(F.lit(True)))


def stored_offsets(offsets: DataFrame) -> DataFrame:
    """The offset table with one row per (group, topic, partition)."""
    return offsets.dropDuplicates(OFFSET_KEY)


def load_positions(offsets: DataFrame, group: str, topics: list[str]) -> DataFrame:
    """A group's stored positions for a topic set, as stored; empty on first use."""
    return (stored_offsets(offsets)
            .filter((F.col("group_id") == F.lit(group)) & F.col("topic").isin(*topics))
            .select("topic", "partition", "next_offset"))


def _marks(marks: DataFrame) -> DataFrame:
    return marks.dropDuplicates(["topic", "partition"]).select("topic", "partition", "earliest_offset")


def clamp_positions(offsets: DataFrame, marks: DataFrame) -> DataFrame:
    """Every stored position raised to its partition's earliest retained offset.

    A position is never lowered; with no retention mark it stays as stored.
    """
    j = stored_offsets(offsets).join(_marks(marks), ["topic", "partition"], "left")
    return j.select("group_id", "topic", "partition", F.col("next_offset").alias("stored"),
                    F.greatest("next_offset", "earliest_offset").alias("next_offset"),
                    (F.greatest("next_offset", "earliest_offset") > F.col("next_offset")).alias("clamped"))


def log_partitions(log: DataFrame, topic: str | None = None) -> DataFrame:
    """``(topic, partition, first_offset, end_offset)`` of partitions present in the log."""
    src = topic_records(log, topic) if topic else log
    return src.groupBy("topic", "partition").agg(F.min("offset").alias("first_offset"),
                                                 (F.max("offset") + 1).alias("end_offset"))


def resume_positions(log: DataFrame, offsets: DataFrame, marks: DataFrame,
                     group: str, topic: str) -> DataFrame:
    """Where a restarted reader begins in each partition of ``topic`` present in the log.

    ``source`` is ``stored``, ``clamped`` (raised to the earliest retained
    offset) or ``earliest`` (no stored position: the retention mark, or the
    first offset present when the mark is unknown).
    """
    parts = log_partitions(log, topic)
    stored = load_positions(offsets, group, [topic]).withColumnRenamed("next_offset", "stored")
    j = (parts.join(stored, ["topic", "partition"], "left")
         .join(_marks(marks), ["topic", "partition"], "left"))
    raised = F.greatest("stored", "earliest_offset")
    return j.select(
        "topic", "partition",
        F.when(F.col("stored").isNotNull(), raised)
         .otherwise(F.coalesce("earliest_offset", "first_offset")).alias("start_offset"),
        F.when(F.col("stored").isNull(), F.lit("earliest"))
         .when(raised > F.col("stored"), F.lit("clamped"))
         .otherwise(F.lit("stored")).alias("source"))


def start_documents(log: DataFrame, offsets: DataFrame, marks: DataFrame, unstored: int = -2) -> DataFrame:
    """Per group the text that opens its reader: ``(group_id, partitions, starting_offsets)``.

    ``starting_offsets`` maps each topic of which the group stores a position to all
    partitions that the log has of it. A partition starts at its stored position, raised to
    the earliest retained offset, or at ``unstored`` without one (-2 for the earliest record,
    -1 for the log's end). Stored positions of partitions that the log doesn't have are
    left out, and so is a group that has no others.
    """
    present = log.select("topic", "partition").distinct()
    stored = stored_offsets(offsets)
    every = stored.select("group_id", "topic").distinct().join(present, "topic")
    start = F.when(F.col("next_offset").isNull(), F.lit(unstored)).otherwise(F.greatest("next_offset", "earliest_offset"))
    placed = (every.join(stored, OFFSET_KEY, "left").join(_marks(marks), ["topic", "partition"], "left")
              .select(*OFFSET_KEY, F.format_string('"%d":%d', "partition", start.cast("long")).alias("entry")))
    topics = placed.groupBy("group_id", "topic").agg(
        F.array_sort(F.collect_list(F.struct("partition", "entry")))["entry"].alias("entries"))
    name = F.expr("substring(to_json(array(topic)), 2, length(to_json(array(topic))) - 2)")  # quoted as JSON wants it
    text = F.concat(name, F.lit(":{"), F.array_join("entries", ","), F.lit("}"))
    whole = F.array_sort(F.collect_list(F.struct("topic", text.alias("text"))))["text"]
    return topics.groupBy("group_id").agg(
        F.sum(F.size("entries")).alias("partitions"),
        F.concat(F.lit("{"), F.array_join(whole, ","), F.lit("}")).alias("starting_offsets"))


def start_offsets(offsets: DataFrame, marks: DataFrame, group: str, topic: str,
                  on_expired: str = "clamp") -> DataFrame:
    """``(topic, partition, start_offset)`` for partitions with a usable stored position."""
    if on_expired not in ("clamp", "fail", "skip"):
        raise ValueError(f"unknown policy {on_expired!r}")
    stored = load_positions(offsets, group, [topic]).join(
        _marks(marks), ["topic", "partition"], "left")
    expired = F.coalesce(F.col("next_offset") < F.col("earliest_offset"), F.lit(False))
    if on_expired == "fail":
        stored = fail_when(stored, expired,
                           f"stored offset of group {group} on {topic} lies below the earliest "
                           "retained offset")
        start = F.col("next_offset")
    elif on_expired == "skip":
        stored = stored.filter(~expired)
        start = F.col("next_offset")
    else:
        start = F.greatest("next_offset", "earliest_offset")
    return stored.select("topic", "partition", start.alias("start_offset"))


def read_from(log: DataFrame, starts: DataFrame, topic: str, on_missing: str = "earliest"
              ) -> DataFrame:
    """Records of ``topic`` at or above each partition's start, each record once.

    ``on_missing`` decides partitions without a start: ``earliest`` reads all
    of their records, ``skip`` reads none. The start filter runs before the
    deduplication, so only records that are read are shuffled.
    """
    if on_missing not in ("earliest", "skip"):
        raise ValueError(f"unknown policy {on_missing!r}")
    how = "left" if on_missing == "earliest" else "inner"
    recs = topic_records(log, topic).join(broadcast_if_small(starts), ["topic", "partition"], how)
    keep = F.col("offset") >= F.col("start_offset")
    if on_missing == "earliest":
        keep = F.col("start_offset").isNull() | keep
    return distinct_records(recs.filter(keep).drop("start_offset"))


def stream_from_offsets(log: DataFrame, offsets: DataFrame, marks: DataFrame,
                        group: str, topic: str) -> DataFrame:
    """Only the partitions the group has stored, each from its stored offset (no clamping)."""
    starts = start_offsets(offsets, marks, group, topic, on_expired="fail")
    return read_from(log, starts, topic, on_missing="skip")


def stream_resume(log: DataFrame, offsets: DataFrame, marks: DataFrame, group: str,
                  topic: str, clamp: bool = True) -> DataFrame:
    """What a restarted reader consumes: stored partitions from their (clamped) position,
    the others from their first retained record."""
    starts = start_offsets(offsets, marks, group, topic, on_expired="clamp" if clamp else "fail")
    return read_from(log, starts, topic, on_missing="earliest")


def consumed_positions(records: DataFrame, group: str) -> DataFrame:
    """``next_offset = largest offset read + 1`` per partition that had records."""
    return records.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset")) \
        .select(F.lit(group).alias("group_id"), "topic", "partition", "next_offset")


def apply_commit(offsets: DataFrame, committed: DataFrame) -> DataFrame:
    """The offset table after upserting ``committed`` on (group_id, topic, partition)."""
    kept = stored_offsets(offsets).join(committed.select(*OFFSET_KEY), OFFSET_KEY, "left_anti")
    return kept.select(*OFFSET_KEY, "next_offset").unionByName(
        committed.select(*OFFSET_KEY, "next_offset"))


def commit_after_read(log: DataFrame, offsets: DataFrame, group: str, topic: str) -> DataFrame:
    """Read ``topic`` to its end from the group's stored offsets, then commit; whole table out."""
    starts = load_positions(offsets, group, [topic]).withColumnRenamed("next_offset", "start_offset")
    read = read_from(log.select("topic", "partition", "offset"), starts, topic, "earliest")
    return apply_commit(offsets, consumed_positions(read, group))


def rewind(log: DataFrame, offsets: DataFrame, marks: DataFrame, group: str, moment: datetime) -> DataFrame:
    """Positions from which ``group`` reads everything since ``moment`` again.

    ``(topic, partition, old_offset, new_offset, n_again)`` for each stored position of the
    group. The new one is that of the first record at or after ``moment``, never beyond the
    old one, unless retention has moved past it; ``n_again`` counts the records between.
    Store them with :func:`rewound_table`.
    """
    stored = (stored_offsets(offsets).where(F.col("group_id") == group)
              .select("topic", "partition", F.col("next_offset").alias("old_offset")))
    read = log.select("topic", "partition", "offset", "timestamp")
    found = (read.where(F.col("timestamp") >= F.lit(moment)).join(broadcast_if_small(stored), ["topic", "partition"])
             .groupBy("topic", "partition").agg(F.min("offset").alias("found")))
    placed = (stored.join(found, ["topic", "partition"], "left").join(_marks(marks), ["topic", "partition"], "left")
              .select("topic", "partition", "old_offset",
                      F.greatest(F.least("old_offset", "found"), "earliest_offset").alias("new_offset")))
    again = (read.join(broadcast_if_small(placed), ["topic", "partition"])
             .where((F.col("offset") >= F.col("new_offset")) & (F.col("offset") < F.col("old_offset")))
             .select("topic", "partition", "offset").distinct()
             .groupBy("topic", "partition").agg(F.count("*").alias("n_again")))
    return placed.join(again, ["topic", "partition"], "left").withColumn("n_again", F.coalesce("n_again", F.lit(0)))


def rewound_table(offsets: DataFrame, rewound: DataFrame, group: str) -> DataFrame:
    """The offset table with the new positions of ``group``; those of other groups stay."""
    return apply_commit(offsets, rewound.select(F.lit(group).alias("group_id"), "topic", "partition",
                                                F.col("new_offset").alias("next_offset")))


def consumer_lag(log: DataFrame, offsets: DataFrame, marks: DataFrame) -> DataFrame:
    """Per stored position: end of log, clamped position, offset lag, unread records, expiry."""
    ids = log.select("topic", "partition", "offset").distinct()
    ends = ids.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))
    pos = (stored_offsets(offsets).join(_marks(marks), ["topic", "partition"], "left")
           .select("group_id", "topic", "partition",
                   F.greatest("next_offset", "earliest_offset").alias("position"),
                   F.coalesce(F.col("next_offset") < F.col("earliest_offset"),
                              F.lit(False)).alias("expired")))
    unread = (ids.join(broadcast_if_small(pos.select(*OFFSET_KEY, "position")),
                       ["topic", "partition"])
              .filter(F.col("offset") >= F.col("position"))
              .groupBy(*OFFSET_KEY).agg(F.count(F.lit(1)).alias("unread")))
    return (pos.join(ends, ["topic", "partition"])
            .join(unread, OFFSET_KEY, "left")
            .select("group_id", "topic", "partition", "position", "end_offset",
                    F.greatest(F.col("end_offset") - F.col("position"), F.lit(0)).alias("lag_offsets"),
                    F.coalesce("unread", F.lit(0)).cast("long").alias("unread"), "expired"))


def catchup_batches(log: DataFrame, offsets: DataFrame, marks: DataFrame, group: str,
                    topic: str, max_per_partition: int = 1000,
                    block_size: int = ordered.DEFAULT_BLOCK) -> DataFrame:
    """Batches of a rate-limited restart: record i of a partition goes to batch i div M."""
    if max_per_partition < 1:
        raise ValueError("max_per_partition must be positive")
    read = stream_resume(log.select("topic", "partition", "offset"), offsets, marks, group, topic)
    pos = ordered.positions(read.select("partition", "offset"), "offset", ["partition"], block_size)
    return (pos.withColumn("batch", F.expr(f"pos div {int(max_per_partition)}"))
            .groupBy("batch", "partition")
            .agg(F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset"),
                 F.count(F.lit(1)).alias("n")))
