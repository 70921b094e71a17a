"""Shared working folders, checkpoints that outlive executors, and linked groups."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster shares, as ``spark.checkpoint.dir`` names it.

    Where the setting is missing, as on a single machine, a temporary folder is used.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = tempfile.mkdtemp(prefix="tidewater-shared-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in the shared folder that no other run uses."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back.

    Later steps start from the files, so neither a lost executor nor a second use
    repeats the work before them.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def own_columns(docs: DataFrame, added: tuple[str, ...], work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The columns of ``docs`` in the rows that ``work`` returns for it.

    ``work`` may add columns of the names ``added``; columns of ``docs`` that are called so
    wait under other names meanwhile and keep their values.
    """
    longest = max(map(len, docs.columns))
    names = {x: x + "_" * longest if x.lower() in added else x for x in docs.columns}
    return work(docs.withColumnsRenamed(names)).select(*[F.col(y).alias(x) for x, y in names.items()])


def linked_groups(links: DataFrame) -> DataFrame:
    """Connected groups of the undirected ``links`` (a, b): one row (id, component) per id.

    ``component`` is the smallest id reachable. Each pass hangs all neighbours of an
    id below its smallest neighbour, first the larger ones, then the smaller ones,
    until every group is a star around its smallest id. Passes needed grow with the
    logarithm of the group's size; no group is ever gathered in one place. Rows with
    a null end link nothing; an id linked only with itself forms its own group.
    """
    own = saved(links.where("a is not null and b is not null")
                .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    edges = own.where("a <> b")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = (both.join(least, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        top = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(top, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(top.select("a", F.col("m").alias("b"))).distinct())
        after = saved(small, "links")
        # A star forest has no id that is both a leaf and a centre.
        done = after.join(after.select(F.col("b").alias("a")).distinct(), "a", "left_semi").isEmpty() \
            and after.groupBy("a").count().where("count > 1").isEmpty()
        edges = after
        if done:
            break
    leaves = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    centres = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    alone = own.where("a = b").select(F.col("a").alias("id")).join(
        edges.select(F.explode(F.array("a", "b")).alias("id")), "id", "left_anti")
    return leaves.unionByName(centres).unionByName(alone.select("id", F.col("id").alias("component")))
