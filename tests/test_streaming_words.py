"""Word counts run as real streams (file source, several micro-batches, restarts)."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tidewater.plans import words as plans
from tidewater.sources.log import stream_log_files
from tidewater.sources.text import stream_lines_files
from tidewater.streaming import words as sw
from tests.conftest import assert_same, plain_rows, rows_of
from tests.streams import split_evenly, write_batches

LINE_SCHEMA = pa.schema([("seq", pa.int64()), ("received_at", pa.timestamp("us", tz="UTC")),
                         ("value", pa.string())])
LINE_DDL = "seq bigint, received_at timestamp, value string"


def at(seconds: float) -> dt.datetime:
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=seconds)


# Four batches two seconds apart: the counting-scope example.
E4 = [[{"seq": 1, "received_at": at(1), "value": "a b"}],
      [{"seq": 2, "received_at": at(3), "value": "a"}],
      [{"seq": 3, "received_at": at(5), "value": "b b"}],
      [{"seq": 4, "received_at": at(7), "value": "c"}]]


def drain(q):
    q.processAllAvailable()
    q.stop()


def test_running_count_survives_restart(spark, scratch):
    src, ckpt = f"{scratch}/in", f"{scratch}/ckpt"
    write_batches(src, E4[:2], LINE_SCHEMA)
    drain(sw.running_word_count(stream_lines_files(spark, src, LINE_DDL), ckpt,
                                query_name="running_a", trigger={"availableNow": True}))
    assert rows_of(spark.table("running_a")) == [("a", 2), ("b", 1)]
    write_batches(src, E4[2:], LINE_SCHEMA, start=2)
    drain(sw.running_word_count(stream_lines_files(spark, src, LINE_DDL), ckpt,
                                query_name="running_b", trigger={"availableNow": True}))
    assert rows_of(spark.table("running_b")) == [("a", 2), ("b", 3), ("c", 1)]


def collector():
    latest: dict = {}

    def sink(df, batch_id):
        for r in df.collect():
            latest[tuple(r[:-1])] = r[-1]
    return latest, sink


def test_per_trigger_counts_forget_each_batch(spark, scratch):
    src = f"{scratch}/in"
    write_batches(src, E4, LINE_SCHEMA)
    seen = []
    drain(sw.per_trigger_word_count(stream_lines_files(spark, src, LINE_DDL), f"{scratch}/ckpt",
                                    lambda df, i: seen.append(sorted(tuple(r) for r in df.collect())),
                                    trigger={"availableNow": True}))
    assert seen == [[("a", 1), ("b", 1)], [("a", 1)], [("b", 2)], [("c", 1)]]


def test_windowed_count_windows_end_on_slide(spark, scratch):
    src = f"{scratch}/in"
    write_batches(src, E4, LINE_SCHEMA)
    latest, sink = collector()
    drain(sw.windowed_word_count(stream_lines_files(spark, src, LINE_DDL), f"{scratch}/ckpt",
                                 sink=sink, trigger={"availableNow": True}))
    got = sorted((int(ws.timestamp()), int(we.timestamp()), w, n)
                 for (ws, we, w), n in latest.items())
    assert got == [(-2, 4, "a", 2), (-2, 4, "b", 1), (2, 8, "a", 1), (2, 8, "b", 2),
                   (2, 8, "c", 1), (6, 12, "c", 1)]


def test_windowed_distinct_words_stream(spark, scratch):
    src = f"{scratch}/in"
    write_batches(src, E4, LINE_SCHEMA)
    latest, sink = collector()
    drain(sw.windowed_distinct_words(stream_lines_files(spark, src, LINE_DDL), f"{scratch}/ckpt",
                                     sink=sink, trigger={"availableNow": True}))
    got = sorted((int(ws.timestamp()), int(we.timestamp()), n) for (ws, we), n in latest.items())
    assert got == [(-2, 4, 2.0), (2, 8, 3.0), (6, 12, 1.0)]


def test_snapshots_after_each_batch(spark, scratch):
    src = f"{scratch}/in"
    write_batches(src, E4, LINE_SCHEMA)
    out = []
    drain(sw.running_snapshots(stream_lines_files(spark, src, LINE_DDL), f"{scratch}/ckpt",
                               lambda df, i: out.extend(df.collect()),
                               trigger={"availableNow": True}))
    got = sorted((int(r.batch_start.timestamp()), r.word, r.n) for r in out)
    assert got == [(0, "a", 1), (0, "b", 1), (2, "a", 2), (2, "b", 1), (4, "a", 2), (4, "b", 3),
                   (6, "a", 2), (6, "b", 3), (6, "c", 1)]


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_streamed_socket_lines_match_batch(spark, data_root, scratch, folder_name):
    folder = f"{data_root}/{folder_name}"
    rows = pq.read_table(f"{folder}/socket_lines.parquet").sort_by("seq").to_pylist()
    src = f"{scratch}/in"
    write_batches(src, split_evenly(rows, 5), LINE_SCHEMA)
    latest, sink = collector()
    drain(sw.windowed_word_count(stream_lines_files(spark, src, LINE_DDL), f"{scratch}/w",
                                 sink=sink, trigger={"availableNow": True}))
    got = plain_rows((ws, we, w, n) for (ws, we, w), n in latest.items())
    assert_same(got, rows_of(plans.word_count_windowed(spark, folder)))
    drain(sw.running_word_count(stream_lines_files(spark, src, LINE_DDL), f"{scratch}/r",
                                query_name=f"running_{folder_name.replace('.', '_')}",
                                trigger={"availableNow": True}))
    assert_same(rows_of(spark.table(f"running_{folder_name.replace('.', '_')}")),
                rows_of(plans.word_count_running(spark, folder)))


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_streamed_log_word_counts_match_batch(spark, data_root, scratch, folder_name):
    folder = f"{data_root}/{folder_name}"
    t = pq.read_table(f"{folder}/message_log.parquet")
    src = f"{scratch}/log"
    write_batches(src, split_evenly(t.to_pylist(), 4), t.schema)
    latest, sink = collector()
    drain(sw.per_interval_word_count(stream_log_files(spark, src, 1), f"{scratch}/ckpt",
                                     sink=sink, trigger={"availableNow": True}, preview_rows=10))
    got = plain_rows((b, w, n) for (b, w), n in latest.items())
    assert_same(got, rows_of(plans.word_count_per_batch(spark, folder)))
    assert os.path.isdir(f"{scratch}/ckpt/state")


def test_keyed_fold_running_total_and_removal(spark, scratch):
    from tidewater.streaming.state import keyed_fold, running_sum_fold

    src = f"{scratch}/in"
    schema = pa.schema([("k", pa.string()), ("v", pa.int64())])
    batches = [[{"k": "a", "v": 1}, {"k": "b", "v": 2}], [{"k": "a", "v": 3}],
               [{"k": "b", "v": -2}, {"k": "c", "v": 5}]]
    write_batches(src, batches, schema)
    stream = spark.readStream.schema("k string, v bigint").option("maxFilesPerTrigger", 1).parquet(src)

    def fold(values, old):
        total = running_sum_fold(values, old)
        return None if total == 0 else total

    latest, sink = collector()
    q = (keyed_fold(stream, "k", "v", fold).writeStream.outputMode("update")
         .option("checkpointLocation", f"{scratch}/ckpt").foreachBatch(sink)
         .trigger(availableNow=True).start())
    drain(q)
    assert latest == {("a",): 4, ("b",): 2, ("c",): 5}
    # b reached zero in the last batch: it was removed, so it was not re-emitted.
    write_batches(src, [[{"k": "b", "v": 7}]], schema, start=3)
    latest2, sink2 = collector()
    q = (keyed_fold(spark.readStream.schema("k string, v bigint").option("maxFilesPerTrigger", 1)
                    .parquet(src), "k", "v", fold).writeStream.outputMode("update")
         .option("checkpointLocation", f"{scratch}/ckpt").foreachBatch(sink2)
         .trigger(availableNow=True).start())
    drain(q)
    assert latest2 == {("b",): 7}


def test_sliding_sum_by_key(spark):
    from tidewater.operators.keyed import sliding_sum_by_key, with_unit_weight

    df = spark.createDataFrame([(at(1), "x", 2), (at(3), "x", 5), (at(7), "y", 1)],
                               "ts timestamp, k string, v bigint")
    got = sorted((int(r.window_start.timestamp()), r.k, r.total)
                 for r in sliding_sum_by_key(df, "ts", "k", "v", "6 seconds", "4 seconds").collect())
    assert got == [(-2, "x", 7), (2, "x", 5), (2, "y", 1), (6, "y", 1)]
    assert with_unit_weight(df).agg({"n": "sum"}).first()[0] == 3


def test_kafka_reader_options():
    from tidewater.sources.log import consumer_group_options, kafka_options

    opts = consumer_group_options("broker:9092", "words", "wc-receiver")
    assert opts["subscribe"] == "words" and opts["startingOffsets"] == "latest"
    assert opts["groupIdPrefix"] == "wc-receiver" and opts["minPartitions"] == "3"
    assigned = kafka_options("broker:9092", assign_json='{"orders":[0,1]}',
                             starting_offsets='{"orders":{"0":5,"1":-2}}')
    assert "subscribe" not in assigned and assigned["assign"] == '{"orders":[0,1]}'


def test_top_words_per_interval_closes_each_interval_once(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    t = pq.read_table(f"{folder}/message_log.parquet")
    rows = sorted(t.to_pylist(), key=lambda r: (r["timestamp"], r["topic"], r["partition"], r["offset"]))
    # A made-up record far past the end moves the watermark beyond every real interval.
    last = dict(rows[-1], topic="words", partition=99, offset=0, value=b"end",
                timestamp=rows[-1]["timestamp"] + dt.timedelta(days=1, hours=1))
    src = f"{scratch}/log"
    write_batches(src, split_evenly(rows, 3) + [[last]], t.schema)
    seen = []
    drain(sw.top_words_per_interval(stream_log_files(spark, src, 1), f"{scratch}/ckpt",
                                    lambda df, i: seen.extend(df.collect()), watermark="1 day",
                                    trigger={"availableNow": True}))
    got = plain_rows(tuple(r) for r in seen)
    assert_same(got, rows_of(plans.top_words_per_batch(spark, folder)))


def test_top_words_per_window_stream(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    rows = pq.read_table(f"{folder}/socket_lines.parquet").sort_by("seq").to_pylist()
    # A made-up line far past the end moves the watermark beyond every real window.
    last = {"seq": rows[-1]["seq"] + 1, "value": "end",
            "received_at": rows[-1]["received_at"] + dt.timedelta(days=1, hours=1)}
    src = f"{scratch}/in"
    write_batches(src, split_evenly(rows, 3) + [[last]], LINE_SCHEMA)
    seen = []
    drain(sw.top_words_per_window(stream_lines_files(spark, src, LINE_DDL), f"{scratch}/ckpt",
                                  lambda df, i: seen.extend(df.collect()), watermark="1 day",
                                  trigger={"availableNow": True}))
    assert_same(plain_rows(tuple(r) for r in seen), rows_of(plans.top_words_per_window(spark, folder)))


def test_a_snapshot_for_each_interval_of_a_trigger(spark, scratch):
    src, out = f"{scratch}/in", {}

    def keep(df, batch_id):
        rows = df.collect()
        out.update({start: {r.word: r.n for r in rows if r.batch_start == start} for start in {r.batch_start for r in rows}})

    def run():
        drain(sw.running_snapshots(stream_lines_files(spark, src, LINE_DDL), f"{scratch}/ckpt", keep,
                                   trigger={"availableNow": True}))
        return {int(start.timestamp()): own for start, own in out.items()}

    write_batches(src, [E4[0] + E4[1]], LINE_SCHEMA)
    assert run() == {0: {"a": 1, "b": 1}, 2: {"a": 2, "b": 1}}
    # After a restart the last interval goes on, and a line from before it counts there.
    more = [{"seq": 9, "received_at": at(3.5), "value": "d"}, {"seq": 10, "received_at": at(0), "value": "d"},
            {"seq": 11, "received_at": at(9), "value": " "}]
    write_batches(src, [more, E4[3]], LINE_SCHEMA, start=1)
    now = {"a": 2, "b": 1, "d": 2}
    assert run() == {0: {"a": 1, "b": 1}, 2: now, 8: {**now, "c": 1}}


def test_late_lines_correct_their_window(spark, scratch):
    src, seen = f"{scratch}/in", []

    def run():
        seen.clear()
        drain(sw.top_words_per_window(stream_lines_files(spark, src, LINE_DDL), f"{scratch}/ckpt",
                                      lambda df, i: seen.extend(df.collect()), watermark="0 seconds", length="4 seconds",
                                      k=2, trigger={"availableNow": True}))
        return sorted((int(r.window_start.timestamp()), r["rank"], r.word, r.n) for r in seen)

    line = lambda second, value: {"seq": 0, "received_at": at(second), "value": value}
    write_batches(src, [[line(1, "a a b")], [line(5, "c")], [line(20000, "d")]], LINE_SCHEMA)
    assert run() == [(0, 1, "a", 2), (0, 2, "b", 1), (4, 1, "c", 1)]
    write_batches(src, [[line(2, "b b")]], LINE_SCHEMA, start=3)
    assert run() == [(0, 1, "b", 3), (0, 2, "a", 2)]


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_reports_of_rising_words_end_up_as_the_batch_query_has_them(spark, data_root, scratch, folder_name):
    folder = f"{data_root}/{folder_name}"
    t = pq.read_table(f"{folder}/message_log.parquet")
    rows = t.to_pylist()
    # A made-up record far past the end ends all real intervals.
    last = dict(rows[-1], topic="words", partition=99, offset=0, value=b"end", timestamp=rows[-1]["timestamp"] + dt.timedelta(days=1))
    src, reports = f"{scratch}/log", {}

    def keep(df, batch_id):
        found = df.collect()
        reports.update({start: [tuple(r) for r in found if r[0] == start and r[1]] for start in {r[0] for r in found}})

    batches = split_evenly(rows, 4) + [[last]]
    for first, part in ((0, batches[:2]), (2, batches[2:])):
        write_batches(src, part, t.schema, start=first)
        drain(sw.trending_words(stream_log_files(spark, src, 1), f"{scratch}/ckpt", keep, trigger={"availableNow": True}))
    assert_same(plain_rows(r for own in reports.values() for r in own), rows_of(plans.trending_words(spark, folder)))
