"""What a message log says over time: versions of a name, latest records, sessions, repeated bookings.

A key may hold a large part of the log. What needs its records in order is therefore worked
out in stretches of time first and carried over from stretch to stretch, so that no task
sorts all records of one key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.time import micros


def versions(named: DataFrame, key: str = "orderid", name: str = "name", block: str = "10 minutes") -> DataFrame:
    """``(key, version, name, valid_from, valid_to)`` from ``named`` records (partition, offset, timestamp).

    Records count in the order of their timestamps, late ones included, and of those
    with equal ones only that of the highest partition, then offset. A record that
    repeats the name before it begins no version; the last version has no end.
    """
    at_once = named.groupBy(key, "timestamp").agg(F.max_by(name, F.struct("partition", "offset")).alias("name"))
    block_of = F.expr(f"unix_micros(timestamp) div {micros(block)}")
    own, whole = Window.partitionBy(key, "_block").orderBy("timestamp"), Window.partitionBy(key, "_block")
    across = Window.partitionBy(key).orderBy("_block")

    local = at_once.withColumn("_block", block_of).withColumn("_before", F.lag("name").over(own))
    ends = local.groupBy(key, "_block").agg(F.max_by("name", "timestamp").alias("_end"))
    ends = ends.select(F.col(key).alias("_key"), F.col("_block").alias("_of"),
                       F.lag("_end").over(Window.partitionBy(key).orderBy("_block")).alias("_earlier"))
    same = F.col(key).eqNullSafe(F.col("_key")) & (F.col("_block") == F.col("_of"))
    before = F.coalesce("_before", "_earlier")
    changes = (local.join(ends, same).where(before.isNull() | (before != F.col("name")))
               .select(key, "_block", "timestamp", "name")
               .withColumn("_place", F.row_number().over(own)).withColumn("_next", F.lead("timestamp").over(own))
               .withColumn("_n", F.count("*").over(whole)))
    counts = changes.where("_place = 1").select(
        F.col(key).alias("_key"), F.col("_block").alias("_of"),
        F.coalesce(F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_base"),
        F.lead("timestamp").over(across).alias("_later"))
    return changes.join(counts, same).select(
        key, (F.col("_base") + F.col("_place")).alias("version"), F.col("name").alias(name),
        F.col("timestamp").alias("valid_from"), F.coalesce("_next", "_later").alias("valid_to"))


def latest_records(log: DataFrame) -> DataFrame:
    """The log as a table: the latest record of each (topic, partition, key), none where that is a tombstone.

    Records without a key are left out. The latest is that of the highest offset, so neither
    copies nor the order of arrival matter, and compacting the result again changes nothing.
    """
    last = F.max_by(F.struct("offset", "value", "timestamp"), "offset").alias("last")
    return (log.where(F.col("key").isNotNull()).groupBy("topic", "partition", "key").agg(last)
            .where(F.col("last.value").isNotNull()).select("topic", "partition", "key", "last.*"))


def sessions(records: DataFrame, key: str = "key", ts: str = "timestamp", gap: str = "60 seconds") -> DataFrame:
    """``(key, session_start, session_end, n)``: runs of records that follow one another by less than ``gap``.

    Records of half a gap always belong together, so they are counted first; a busy key
    then has a row for each such stretch, not for each record.
    """
    stretch = F.expr(f"unix_micros({ts}) div {max(1, micros(gap) // 2)}")
    short = records.groupBy(key, stretch.alias("_s")).agg(
        F.min(ts).alias("_first"), F.max(ts).alias("_last"), F.count("*").alias("_n"))
    order = Window.partitionBy(key).orderBy("_s")
    silence = F.unix_micros("_first") - F.unix_micros(F.lag("_last").over(order))
    return (short.withColumn("_new", F.coalesce(silence >= micros(gap), F.lit(True)).cast("int"))
            .withColumn("_session", F.sum("_new").over(order)).groupBy(key, "_session")
            .agg(F.min("_first").alias("session_start"), F.max("_last").alias("session_end"), F.sum("_n").alias("n"))
            .drop("_session"))


def double_bookings(parsed: DataFrame, key: str = "id") -> DataFrame:
    """Ids that several records carry: ``(key, bookings, payloads, first_booked, last_booked)``.

    ``payloads`` counts their distinct values: one for plain retries, more where entries conflict.
    """
    alike = parsed.groupBy(key, "value").agg(F.count("*").alias("n"), F.min("timestamp").alias("first"),
                                             F.max("timestamp").alias("last"))
    return (alike.groupBy(key).agg(F.sum("n").alias("bookings"), F.count("*").alias("payloads"),
                                   F.min("first").alias("first_booked"), F.max("last").alias("last_booked"))
            .where("bookings > 1"))
