"""Cases in which values were once lost, cut or written twice."""

from __future__ import annotations

import time

import pyarrow as pa
import pytest

from pyspark.sql import functions as F

from tests.streams import write_batches
from tidewater.functions.split import split_whitespace
from tidewater.operators import keyed
from tidewater.sinks import jdbc
from tidewater.sinks.tables import append_new_records
from tidewater.sources.jdbc import JdbcTarget
from tidewater.streaming.state import keyed_fold, running_sum_fold


@pytest.mark.parametrize("chunk", ["2", "10000"])
def test_fold_sees_all_values_of_a_batch(spark, scratch, chunk):
    write_batches(f"{scratch}/in", [[{"k": "a", "v": v} for v in (1, -1, 5)]],
                  pa.schema([("k", pa.string()), ("v", pa.int64())]))
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", chunk)
    rows = []
    try:
        stream = spark.readStream.schema("k string, v bigint").parquet(f"{scratch}/in")
        (keyed_fold(stream, "k", "v", lambda values, old: running_sum_fold(values, old) or None)
         .writeStream.outputMode("update").option("checkpointLocation", f"{scratch}/ckpt")
         .foreachBatch(lambda df, i: rows.extend(df.collect())).trigger(availableNow=True).start().awaitTermination())
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert [tuple(x) for x in rows] == [("a", 5)]


def test_long_run_of_separators_splits_in_linear_time(spark):
    line = spark.createDataFrame([("a" + " " * 100_000 + "b",)], "value string")
    began = time.monotonic()
    assert line.select(split_whitespace("value")).first()[0] == ["a", "b"]
    assert time.monotonic() - began < 10


@pytest.mark.parametrize("prefix", ["", "file:", "file://"])
def test_second_landing_adds_nothing(spark, scratch, prefix):
    records = spark.range(50).select(F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"))
    path = f"{prefix}{scratch}/landed"
    assert [append_new_records(records, path) for _ in range(2)] == [50, 0]


def test_mean_beyond_64_bit_sums(spark):
    pairs = spark.createDataFrame([("a", 2**62), ("a", 2**62), ("a", 2**62)], "k string, v bigint")
    assert [tuple(x) for x in keyed.mean_by_key(pairs).collect()] == [("a", float(2**62))]


def test_overlong_text_fails_instead_of_being_cut(spark):
    target = JdbcTarget("jdbc:derby:memory:overlong;create=true",
                        {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"})
    columns = {"orderid": "VARCHAR(10)", "name": "VARCHAR(10)"}
    with jdbc.connection(spark, target) as conn:
        jdbc.create_table(conn, "registry", columns, ["orderid"])
    jdbc.upsert(spark.createDataFrame([("x" * 10, "a")], "orderid string, name string"), target, "registry",
                ["orderid"], columns)
    with pytest.raises(ValueError, match="longer than"):
        jdbc.upsert(spark.createDataFrame([("x" * 11, "b")], "orderid string, name string"), target, "registry",
                    ["orderid"], columns)
