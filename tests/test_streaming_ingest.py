"""Ingestion jobs as real streams into an embedded Derby database (in memory, no server)."""

from __future__ import annotations

import datetime as dt
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tidewater.plans import log as log_plans
from tidewater.plans import offsets as offset_plans
from tidewater.plans import orders as order_plans
from tidewater.sinks import jdbc
from tidewater.sources.jdbc import JdbcTarget, read_table
from tidewater.sources.log import stream_log_files
from tidewater.streaming import ingest
from tests.conftest import assert_same, rows_of
from tests.streams import split_evenly, write_batches

LOG_SCHEMA = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()),
                        ("partition", pa.int32()), ("offset", pa.int64()),
                        ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32())])


def derby() -> JdbcTarget:
    return JdbcTarget(f"jdbc:derby:memory:tw{uuid.uuid4().hex[:12]};create=true",
                      {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"})


def msg(topic, offset, value, partition=0, seconds=0):
    return {"key": None, "value": None if value is None else value.encode(), "topic": topic,
            "partition": partition, "offset": offset,
            "timestamp": dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=seconds),
            "timestampType": 0}


# One partition with two orders: ann then cy for id 1, bob twice for id 2.
E6 = [msg("orders", i, v, seconds=i) for i, v in enumerate(["ann,1", "bob,2", "cy,1", "bob,2"])]


class Crash(RuntimeError):
    pass


def crash(batch_id):
    raise Crash("stopped between the data write and the position write")


def run(q):
    try:
        q.processAllAvailable()
    finally:
        q.stop()


def table_rows(spark, target, table):
    return rows_of(read_table(spark, target, jdbc.q(table)))


def positions(store, group, topic):
    return store.load(group, topic)


def idempotent(spark, src, ckpt, target, store, before_commit=None):
    job = ingest.LogBatchJob(store, "order-upsert", "orders", before_commit=before_commit)
    return ingest.ingest_idempotent(stream_log_files(spark, src, 1), job, target, "myorders", ckpt,
                                    trigger={"availableNow": True})


def transactional(spark, src, ckpt, target, store, before_commit=None, topic="orders"):
    job = ingest.LogBatchJob(store, "ledger-tx", topic, on_expired="fail",
                             before_commit=before_commit)
    return ingest.ingest_transactional(stream_log_files(spark, src, 1), job, target, "mydata", ckpt,
                                       trigger={"availableNow": True})


def test_idempotent_clean_replay_crash_retry(spark, scratch):
    target = derby()
    store = jdbc.OffsetStore(spark, target)
    write_batches(f"{scratch}/in", [E6[:2], E6[2:]], LOG_SCHEMA)
    run(idempotent(spark, f"{scratch}/in", f"{scratch}/c1", target, store))
    assert table_rows(spark, target, "myorders") == [("1", "cy"), ("2", "bob")]
    assert positions(store, "order-upsert", "orders") == {0: 4}
    # A new checkpoint replays everything: the stored positions skip it all.
    run(idempotent(spark, f"{scratch}/in", f"{scratch}/c2", target, store))
    assert table_rows(spark, target, "myorders") == [("1", "cy"), ("2", "bob")]
    assert positions(store, "order-upsert", "orders") == {0: 4}


def test_idempotent_crash_then_retry(spark, scratch):
    target = derby()
    store = jdbc.OffsetStore(spark, target)
    write_batches(f"{scratch}/in", [E6], LOG_SCHEMA)
    with pytest.raises(Exception):
        run(idempotent(spark, f"{scratch}/in", f"{scratch}/c", target, store, crash))
    assert table_rows(spark, target, "myorders") == [("1", "cy"), ("2", "bob")]
    assert positions(store, "order-upsert", "orders") == {}
    run(idempotent(spark, f"{scratch}/in", f"{scratch}/c", target, store))
    assert table_rows(spark, target, "myorders") == [("1", "cy"), ("2", "bob")]
    assert positions(store, "order-upsert", "orders") == {0: 4}


def test_transactional_crash_retry_replay(spark, scratch):
    target = derby()
    store = jdbc.OffsetStore(spark, target)
    write_batches(f"{scratch}/in", [E6], LOG_SCHEMA)
    with pytest.raises(Exception):
        run(transactional(spark, f"{scratch}/in", f"{scratch}/c", target, store, crash))
    assert table_rows(spark, target, "mydata") == []
    assert positions(store, "ledger-tx", "orders") == {}
    run(transactional(spark, f"{scratch}/in", f"{scratch}/c", target, store))
    expected = [("orders", 0, 0, "ann", "1"), ("orders", 0, 1, "bob", "2"),
                ("orders", 0, 2, "cy", "1"), ("orders", 0, 3, "bob", "2")]
    assert table_rows(spark, target, "mydata") == expected
    run(transactional(spark, f"{scratch}/in", f"{scratch}/c2", target, store))
    assert table_rows(spark, target, "mydata") == expected
    assert positions(store, "ledger-tx", "orders") == {0: 4}


def test_transactional_malformed_writes_nothing(spark, scratch):
    # Made-up ledger messages: one good, one missing its id, one tombstone.
    target = derby()
    store = jdbc.OffsetStore(spark, target)
    bad = [msg("orders", 0, "ann,1"), msg("orders", 1, "a,"), msg("orders", 2, None)]
    write_batches(f"{scratch}/in", [bad], LOG_SCHEMA)
    with pytest.raises(Exception, match="malformed"):
        run(transactional(spark, f"{scratch}/in", f"{scratch}/c", target, store))
    assert table_rows(spark, target, "mydata") == []
    assert positions(store, "ledger-tx", "orders") == {}


def test_position_conflict_rolls_back(spark):
    target = derby()
    store = jdbc.OffsetStore(spark, target)
    store.commit("g", "t", {}, {0: 5})
    with pytest.raises(jdbc.PositionConflict):
        store.commit("g", "t", {0: 3}, {0: 9})
    assert store.load("g", "t") == {0: 5}


def _seed_positions(spark, store, folder, group):
    offs = [r for r in pq.read_table(f"{folder}/consumer_offsets.parquet").to_pylist()
            if r["group_id"] == group]
    by_topic: dict = {}
    for r in offs:
        by_topic.setdefault(r["topic"], {})[r["partition"]] = r["next_offset"]
    for topic, after in by_topic.items():
        store.commit(group, topic, {}, after)


def _replay_log(folder, dest, parts=4):
    """Deliver the table as a log does: each partition in offset order, copies included.

    The table may list rows in any order (the odd sample shuffles them); a
    position-based reader relies on offsets rising within a partition.
    """
    t = pq.read_table(f"{folder}/message_log.parquet")
    rows = sorted(t.to_pylist(), key=lambda r: (r["topic"], r["partition"], r["offset"]))
    write_batches(dest, split_evenly(rows, parts), t.schema)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_sample_log_streams_match_batch_queries(spark, data_root, scratch, folder_name):
    folder = f"{data_root}/{folder_name}"
    marks = spark.read.parquet(f"{folder}/retention_marks.parquet")
    _replay_log(folder, f"{scratch}/log")

    target = derby()
    store = jdbc.OffsetStore(spark, target)
    _seed_positions(spark, store, folder, "order-count")
    job = ingest.LogBatchJob(store, "order-count", "orders", on_expired="fail", marks=marks)
    run(ingest.resumable_count(stream_log_files(spark, f"{scratch}/log", 1), job, target, "counts",
                               f"{scratch}/c1", trigger={"availableNow": True}))
    assert_same(table_rows(spark, target, "counts"),
                rows_of(offset_plans.resumable_count(spark, folder)))

    _seed_positions(spark, store, folder, "order-upsert")
    seed = spark.read.parquet(f"{folder}/order_registry.parquet").select("orderid", "name")
    jdbc.upsert(seed, target, "myorders", ["orderid"], ingest.REGISTRY_COLUMNS)
    job = ingest.LogBatchJob(store, "order-upsert", "orders", marks=marks)
    run(ingest.ingest_idempotent(stream_log_files(spark, f"{scratch}/log", 1), job, target,
                                 "myorders", f"{scratch}/c2", trigger={"availableNow": True}))
    assert_same(table_rows(spark, target, "myorders"),
                rows_of(order_plans.ingest_idempotent(spark, folder)))

    _seed_positions(spark, store, folder, "ledger-tx")
    job = ingest.LogBatchJob(store, "ledger-tx", "ledger", on_expired="fail", marks=marks)
    try:
        expected = rows_of(order_plans.ingest_transactional(spark, folder))
    except Exception:
        expected = None
    stream = ingest.ingest_transactional(stream_log_files(spark, f"{scratch}/log", 1), job, target,
                                         "mydata", f"{scratch}/c3", trigger={"availableNow": True})
    if expected is None:
        # A malformed ledger record fails the job; what landed before it stays consistent.
        with pytest.raises(Exception):
            run(stream)
        landed = table_rows(spark, target, "mydata")
        stored = store.load("ledger-tx", "ledger")
        for _, part, off, _, _ in landed:
            assert off < stored[part]
    else:
        run(stream)
        assert_same(table_rows(spark, target, "mydata"), expected)


def test_land_raw_once(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    _replay_log(folder, f"{scratch}/log", 3)
    out = f"{scratch}/raw"
    run(ingest.land_raw(stream_log_files(spark, f"{scratch}/log", 1), out, f"{scratch}/c",
                        trigger={"availableNow": True}))
    cols = ["topic", "partition", "offset", "key", "value", "timestamp", "timestampType"]
    expected = rows_of(log_plans.land_topic_raw(spark, folder))
    assert_same(rows_of(spark.read.parquet(out).select(*cols)), expected)
    # Repeating already landed records in a new file adds nothing.
    t = pq.read_table(f"{folder}/message_log.parquet")
    write_batches(f"{scratch}/log", [t.slice(0, 50).to_pylist()], t.schema, start=10)
    run(ingest.land_raw(stream_log_files(spark, f"{scratch}/log", 1), out, f"{scratch}/c",
                        trigger={"availableNow": True}))
    assert_same(rows_of(spark.read.parquet(out).select(*cols)), expected)


def test_consumer_group_word_count_stream(spark, data_root, scratch):
    from tidewater.plans import words as word_plans

    folder = f"{data_root}/sf0.01"
    marks = spark.read.parquet(f"{folder}/retention_marks.parquet")
    _replay_log(folder, f"{scratch}/log")
    target = derby()
    store = jdbc.OffsetStore(spark, target)
    _seed_positions(spark, store, folder, "wc-receiver")
    job = ingest.LogBatchJob(store, "wc-receiver", "words", on_expired="skip", on_missing="skip",
                             marks=marks)
    run(ingest.consumer_group_word_count(stream_log_files(spark, f"{scratch}/log", 1), job, target,
                                         "wc", f"{scratch}/c", preview_rows=3,
                                         trigger={"availableNow": True}))
    assert_same(table_rows(spark, target, "wc"),
                rows_of(word_plans.word_count_consumer_group(spark, folder)))


def test_append_new_records_is_idempotent(spark, data_root, scratch):
    from tidewater.sinks.tables import append_new_records

    folder = f"{data_root}/sf0.001"
    recs = log_plans.land_topic_raw(spark, folder)
    out = f"{scratch}/landed"
    assert append_new_records(recs, out) == recs.count()
    assert append_new_records(recs, out) == 0
    cols = ["topic", "partition", "offset", "key", "value", "timestamp", "timestampType"]
    assert_same(rows_of(spark.read.parquet(out).select(*cols)), rows_of(recs))


def test_staged_repeats_land_once(spark):
    target = derby()
    rows = spark.createDataFrame([("orders", 0, 1, "a", "1"), ("orders", 0, 1, "a", "1"),
                                  ("orders", 0, 2, "a,b", "2")],
                                 "topic string, partition int, offset bigint, name string, id string")
    with jdbc.connection(spark, target) as c:
        jdbc.create_table(c, "mydata", ingest.LEDGER_COLUMNS, ["topic", "partition", "offset"])
    staging = jdbc.stage(rows, target)
    with jdbc.connection(spark, target) as c:
        assert jdbc.insert_select(c, "mydata", staging, ingest.LEDGER_COLUMNS) == 2
    counts = spark.createDataFrame([("k", 2), ("k", 2), ("k ", 5)], "orderid string, name string")
    jdbc.upsert(counts.select("orderid", "name"), target, "reg", ["orderid"], ingest.REGISTRY_COLUMNS)
    assert table_rows(spark, target, "reg") == [("k", "2"), ("k ", "5")]


def test_idempotent_late_record_across_batches(spark, scratch):
    # Partition 0 holds a,1 at 10 s then a late c,1 stamped 3 s; partition 1 holds b,1 at 5 s.
    # All at once: partition 0's winner is c (higher offset), and across partitions b
    # (5 s) beats c (3 s). A newest-batch-overwrites upsert would end with c.
    target = derby()
    store = jdbc.OffsetStore(spark, target)
    b1 = [msg("orders", 1, "a,1", partition=0, seconds=10), msg("orders", 0, "b,1", partition=1, seconds=5)]
    b2 = [msg("orders", 2, "c,1", partition=0, seconds=3)]
    write_batches(f"{scratch}/in", [b1, b2], LOG_SCHEMA)
    run(idempotent(spark, f"{scratch}/in", f"{scratch}/c", target, store))
    assert table_rows(spark, target, "myorders") == [("1", "b")]
    assert positions(store, "order-upsert", "orders") == {0: 3, 1: 1}


def test_partitioned_table_read(spark):
    from tidewater.sources.jdbc import read_table

    target = derby()
    df = spark.range(0, 1000).selectExpr("id AS k", "CAST(id * 2 AS BIGINT) AS v")
    df.write.jdbc(target.url, "nums", properties=dict(target.properties))
    got = read_table(spark, target, "nums", ["k", "v"], partition_column="k", lower=0, upper=1000,
                     partitions=4)
    assert got.rdd.getNumPartitions() == 4
    assert got.count() == 1000 and got.agg({"v": "sum"}).first()[0] == 999000


def test_offset_store_feeds_batch_operators(spark, data_root):
    from tidewater.operators import offsets as off

    folder = f"{data_root}/sf0.01"
    target = derby()
    store = jdbc.OffsetStore(spark, target)
    _seed_positions(spark, store, folder, "order-upsert")
    _seed_positions(spark, store, folder, "ledger-tx")
    log = spark.read.parquet(f"{folder}/message_log.parquet")
    marks = spark.read.parquet(f"{folder}/retention_marks.parquet")
    from_sql = off.consumer_lag(log, store.frame(), marks)
    from_files = off.consumer_lag(log, spark.read.parquet(f"{folder}/consumer_offsets.parquet")
                                  .filter("group_id IN ('order-upsert', 'ledger-tx')"), marks)
    assert_same(rows_of(from_sql), rows_of(from_files))
