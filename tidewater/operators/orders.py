"""Order messages ``name,orderid``: filtering, parsing, quarantine and upsert.

A message is parsed by comma fields with no quoting or trimming; a value is
usable when it contains a comma and keeps at least two fields once trailing
empty fields are dropped. Records are identified by (topic, partition, offset),
never by content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.decode import is_valid_utf8, utf8_text
from tidewater.functions.fields import (REASON_MISSING_FIELD, REASON_NO_COMMA, REASON_NULL, comma_fields, field,
                                        malformed_reason)


def with_text(records: DataFrame) -> DataFrame:
    """Adds ``value_text``: the value bytes as repaired UTF-8."""
    return records.withColumn("value_text", utf8_text("value"))


def filter_contains(records: DataFrame, needle: str = ",") -> DataFrame:
    """Records whose decoded value contains ``needle``; null values are dropped."""
    return with_text(records).filter(F.col("value_text").contains(needle))


def parse_orders(records: DataFrame, on_malformed: str = "drop",
                 name: str = "name", key: str = "orderid") -> DataFrame:
    """Adds ``name`` and the id from comma fields 1 and 2 of the decoded value.

    ``on_malformed="drop"`` leaves unparsable records out; ``"fail"`` raises,
    from a filter so the check always runs.
    """
    t = with_text(records)
    reason = malformed_reason("value_text")
    if on_malformed == "drop":
        t = t.filter(reason.isNull())
    elif on_malformed == "fail":
        t = t.filter(F.when(reason.isNotNull(),
                            F.raise_error(F.concat(F.lit("malformed message at "), F.col("topic"),
                                                   F.lit("/"), F.col("partition").cast("string"),
                                                   F.lit("@"), F.col("offset").cast("string"))))
                     .otherwise(F.lit(True)))
    else:
        raise ValueError(f"unknown policy {on_malformed!r}")
    fields = comma_fields("value_text")
    return t.withColumn(name, field(fields, 0)).withColumn(key, field(fields, 1))


def quarantine(records: DataFrame) -> DataFrame:
    """Unparsable records with ``reason`` and whether the bytes were valid UTF-8."""
    t = with_text(records).withColumn("reason", malformed_reason("value_text"))
    return (t.filter(F.col("reason").isNotNull())
            .select("partition", "offset", "reason",
                    F.coalesce(~is_valid_utf8("value"), F.lit(False)).alias("invalid_utf8"),
                    "value"))


def malformed(records: DataFrame) -> DataFrame:
    """Unparsable records with their id, ``reason`` and original bytes, for a quarantine table."""
    t = with_text(records).withColumn("reason", malformed_reason("value_text"))
    return t.where(F.col("reason").isNotNull()).select("topic", "partition", "offset", "reason", "value")


def account(records: DataFrame) -> DataFrame:
    """What became of the ``records`` read from each partition.

    ``from_offset`` and ``until_offset`` (exclusive) bound them; ``n_null``, ``n_no_comma`` and
    ``n_missing_field`` count those that can't be parsed, ``n_won`` those whose name stands for
    its order id in the end, and ``n_superseded`` the other well-formed ones. These five
    add up to ``n_read``.
    """
    t = with_text(records).withColumn("reason", malformed_reason("value_text"))
    read = t.groupBy("partition").agg(
        F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset"), F.count("*").alias("n_read"),
        *[F.count_if(F.col("reason") == x).alias(f"n_{x}") for x in (REASON_NULL, REASON_NO_COMMA, REASON_MISSING_FIELD)],
        F.count_if(F.col("reason").isNull()).alias("_fine"))
    # One message of a partition and order id can win: that of the highest offset.
    last = parse_orders(records).groupBy("orderid", "partition").agg(F.max_by("timestamp", "offset").alias("ts"))
    won = (last.groupBy("orderid").agg(F.max(F.struct("ts", "partition"))["partition"].alias("partition"))
           .groupBy("partition").agg(F.count("*").alias("_won")))
    n_won = F.coalesce("_won", F.lit(0))
    return read.join(won, "partition", "left").select(
        "partition", "from_offset", "until_offset", "n_read", "n_null", "n_no_comma", "n_missing_field",
        n_won.alias("n_won"), (F.col("_fine") - n_won).alias("n_superseded"))


def latest_per_key(parsed: DataFrame, key: str = "orderid", name: str = "name") -> DataFrame:
    """The winning message per key: highest offset within a partition, then across
    partitions the latest timestamp, then the higher partition.

    Both levels are ``max_by`` aggregates, which combine partially before each
    shuffle, so a key updated millions of times ships one row per split.
    """
    per_part = (parsed.groupBy(key, "partition")
                .agg(F.max_by(F.struct(F.col(name).alias("n"), F.col("timestamp").alias("ts")),
                              F.col("offset")).alias("w")))
    return (per_part.groupBy(key)
            .agg(F.max_by(F.col("w.n"), F.struct(F.col("w.ts"), F.col("partition"))).alias(name)))


def upsert(target: DataFrame, winners: DataFrame, key: str = "orderid") -> DataFrame:
    """``target`` after inserting new keys and overwriting existing ones with ``winners``.

    One full outer join, so that the work behind ``winners`` is done once.
    """
    new = winners.select(F.struct(*target.columns).alias("_new"), F.col(key).alias("_key"))
    old = target.select(F.struct(*target.columns).alias("_old"), F.col(key).alias("_own"))
    kept = F.coalesce("_new", "_old")
    return old.join(new, F.col("_own") == F.col("_key"), "full_outer").select(kept.alias("row")).select("row.*")


def change_summary(target: DataFrame, winners: DataFrame, key: str = "orderid",
                   name: str = "name") -> DataFrame:
    """Counts of keys ``inserted``, ``renamed``, ``unchanged`` and ``untouched`` by an upsert."""
    t = target.select(key, F.col(name).alias("_old"), F.lit(True).alias("_in_target"))
    w = winners.select(key, F.col(name).alias("_new"), F.lit(True).alias("_in_winners"))
    j = t.join(w, key, "full_outer")
    outcome = (F.when(F.col("_in_winners").isNull(), F.lit("untouched"))
               .when(F.col("_in_target").isNull(), F.lit("inserted"))
               .when(F.col("_old").eqNullSafe(F.col("_new")), F.lit("unchanged"))
               .otherwise(F.lit("renamed")))
    return j.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("n"))


def name_races(parsed: DataFrame, key: str = "orderid", name: str = "name") -> DataFrame:
    """Keys whose name after an upsert is a matter of luck: ``(key, partitions, names, latest_name)``.

    An upsert applies each partition in offset order but the partitions in any order, so the
    last message of any partition may win. Keys stay whose last messages carry different
    names. ``latest_name`` is the one with the latest timestamp, then of the higher partition.
    """
    last = parsed.groupBy(key, "partition").agg(
        F.max_by(F.struct(F.col(name).alias("name"), F.col("timestamp").alias("ts")), "offset").alias("last"))
    return (last.groupBy(key).agg(F.count("*").alias("partitions"), F.array_sort(F.collect_set("last.name")).alias("names"),
                                  F.max_by("last.name", F.struct("last.ts", "partition")).alias("latest_name"))
            .where(F.size("names") > 1))


def reconcile(logged: DataFrame, landed: DataFrame, entry: list[str]) -> DataFrame:
    """Entries of the log that a table lacks or holds too often: ``(*entry, expected, landed)``.

    ``expected`` counts the rows of ``logged``, one per record, and ``landed`` those of the
    table. Entries that only the table has are left out, as the log may have expired.
    """
    both = (logged.select(*entry, F.lit(1).alias("_log"), F.lit(0).alias("_table"))
            .unionAll(landed.select(*entry, F.lit(0), F.lit(1))))
    return (both.groupBy(*entry).agg(F.sum("_log").alias("expected"), F.sum("_table").alias("landed"))
            .where((F.col("expected") > 0) & (F.col("expected") != F.col("landed"))))
