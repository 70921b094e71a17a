"""Parquet tables as sinks for batch runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.sources.log import RECORD_ID


def append_new_records(records: DataFrame, path: str, partition_by: str = "topic") -> int:
    """Append to the landed table at ``path`` only records whose id it does not hold yet.

    ``records`` must already hold each id once. The existing side of the
    anti-join is read with the id columns only, restricted to the partitions
    and offset ranges of the new records (one row per log partition, which the
    planner broadcasts on its own once it sees the size), so a rerun over the
    same input adds nothing and reads little. Returns the number of rows appended.
    """
    spark = records.sparkSession
    fresh = records
    if exists(spark, path):
        bounds = records.groupBy("topic", "partition").agg(F.min("offset").alias("_lo"),
                                                           F.max("offset").alias("_hi"))
        landed = (spark.read.parquet(path).select(*RECORD_ID)
                  .join(bounds, ["topic", "partition"])
                  .filter(F.col("offset").between(F.col("_lo"), F.col("_hi")))
                  .select(*RECORD_ID))
        fresh = records.join(landed, RECORD_ID, "left_anti")
    fresh = fresh.persist()
    try:
        n = fresh.count()
        if n:
            fresh.write.mode("append").partitionBy(partition_by).parquet(path)
        return n
    finally:
        fresh.unpersist()


def exists(spark, path: str) -> bool:
    """Whether there is a file or folder at ``path``, on any file system that Spark reads."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def save_bucketed(df: DataFrame, table: str, key: str, buckets: int, mode: str = "overwrite") -> None:
    """Save ``df`` as a catalog table bucketed and sorted by ``key``.

    A join or anti-join on ``key`` with a side shuffled into the same number of
    partitions then reads this table without shuffling it, which is what keeps
    repeated upserts into a large registry from re-shuffling the registry.
    """
    (df.write.mode(mode).bucketBy(buckets, key).sortBy(key).format("parquet")
     .saveAsTable(table))
