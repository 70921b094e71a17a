"""Reports on intervals of a stream: each once it has ended, and again when late rows change it.

Every micro-batch appends its counts per interval and word to a table in the query's checkpoint
folder. A report reads its interval's counts from there, so no row is too late to count, and the
table's partitions by hour keep the read short. A batch that runs again after a crash appends
the same counts again; they count once, as rows of one batch, interval and word are equal.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions.time import micros
from tidewater.sinks.tables import exists

HOUR = 3_600_000_000
COUNTS = "batch long, start long, end long, word string, n long, hour long"


def report_intervals(rows: DataFrame, checkpoint: str, count: Callable[[DataFrame], DataFrame],
                     report: Callable[[DataFrame], DataFrame], sink: Callable[[DataFrame, int], None],
                     delay: str, reach: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Hand ``sink`` a report on each interval of ``rows`` that has ended.

    ``count`` turns a micro-batch into ``(w, word, n)`` with a window struct ``w``; ``report``
    gets ``(window_start, window_end, word, n)`` over all batches so far and returns rows with
    ``window_start``. An interval has ended once another one has rows that starts ``delay``
    after its end. Rows that come later lead to a new report, which stands for the
    earlier one. ``reach`` is the time before an interval whose counts its report also needs.
    """
    counts, progress = f"{checkpoint}/counts", f"{checkpoint}/reported"
    before = micros(reach) if reach else 0
    reported: list[int] = []  # the time up to which intervals have been reported

    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        own = count(batch).select(
            F.lit(batch_id).cast("long").alias("batch"), F.unix_micros("w.start").alias("start"),
            F.unix_micros("w.end").alias("end"), "word", "n").withColumn("hour", F.expr(f"start div {HOUR}")).persist()
        try:
            first, latest = own.agg(F.min("start"), F.max("start")).first()
            if latest is None:
                return
            own.write.mode("append").partitionBy("hour").parquet(counts)
            if not reported:
                old = spark.read.parquet(progress).agg(F.max("until")).first()[0] if exists(spark, progress) else None
                reported.append(first if old is None else old)
            until = reported[-1]
            ended = max(until, latest - micros(delay))
            known = spark.read.schema(COUNTS).parquet(counts)
            # Windows of any length that end after ``until`` may start before it.
            span = own.agg(F.max(F.col("end") - F.col("start"))).first()[0]
            known = known.where(F.col("hour") >= (min(first, until - span) - before) // HOUR - 1)
            late = own.select("start", "end").distinct()
            if before:
                late = late.unionAll(late.select(F.col("start") + before, F.col("end") + before))
            due = (known.select("start", "end").where(F.col("end") > until).unionAll(late)
                   .where(F.col("end") <= ended).distinct())
            whole = (known.groupBy("batch", "start", "end", "word").agg(F.max("n").alias("n"))
                     .groupBy("start", "end", "word").agg(F.sum("n").alias("n")))
            needed = due
            if before:
                needed = due.unionAll(due.select(F.col("start") - before, F.col("end") - before)).distinct()
            found = report(whole.join(needed, ["start", "end"], "left_semi").select(
                F.timestamp_micros("start").alias("window_start"), F.timestamp_micros("end").alias("window_end"), "word", "n"))
            starts = due.select(F.timestamp_micros("start").alias("window_start")).distinct()
            found = found.join(starts, "window_start", "left_semi").persist()
            try:
                if not found.isEmpty():
                    sink(found, batch_id)
            finally:
                found.unpersist()
            if ended > until:
                # Noted after the report, so that a crash in between repeats it.
                spark.range(1).select(F.lit(ended).cast("long").alias("until")).write.mode("append").parquet(progress)
                reported.append(ended)
        finally:
            own.unpersist()

    out = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each)
    return (out.trigger(**trigger) if trigger else out).start()
