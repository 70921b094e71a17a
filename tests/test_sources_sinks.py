"""Text files in and out, Kafka offset maps, previews and the strict resume."""

from __future__ import annotations

import json
import os

import pytest

from tidewater.operators import lines
from tidewater.sinks.text import with_preview, write_lines
from tidewater.sources.log import starting_offsets_json
from tidewater.sources.text import read_text

# Five tab-separated lines with no final newline.
F5 = "1\t12:01\t100\n1\t12:02\t200\n1\t12:50\t100\n2\t12:50\t100\n3\t13:01\t200"


def test_text_file_grouped_and_written(spark, scratch):
    path = os.path.join(scratch, "gbk.txt")
    with open(path, "w") as fh:
        fh.write(F5)
    grouped = lines.group_tsv(read_text(spark, path))
    got = {r.key: r.vals for r in grouped.collect()}
    assert got == {"1_12:01": ["100"], "1_12:02": ["200"], "1_12:50": ["100"],
                   "2_12:50": ["100"], "3_13:01": ["200"]}
    out = os.path.join(scratch, "out")
    write_lines(lines.list_lines(grouped), out, column="value")
    text = sorted(r.value for r in spark.read.text(out).collect())
    assert text[0] == "1_12:01:List(100)" and len(text) == 5


def test_starting_offsets_json(spark):
    pos = spark.createDataFrame([("orders", 0, 5), ("orders", 1, None), ("words", 2, 9)],
                                "topic string, partition int, start_offset bigint")
    assert json.loads(starting_offsets_json(pos)) == {"orders": {"0": 5, "1": -2},
                                                      "words": {"2": 9}}


def test_preview_skips_empty_batches(spark, capsys):
    seen = []
    fn = with_preview(lambda df, i: seen.append(i), ["k"], 2)
    fn(spark.createDataFrame([("b",), ("a",), ("c",)], "k string"), 7)
    fn(spark.createDataFrame([], "k string"), 8)
    out = capsys.readouterr().out
    assert "batch 7" in out and "batch 8" not in out and "('a',)" in out and "('c',)" not in out
    assert seen == [7]


def test_expired_position_fails_before_writing(spark, scratch):
    from tests.streams import write_batches
    from tests.test_streaming_ingest import LOG_SCHEMA, derby, msg, run
    from tidewater.sinks import jdbc
    from tidewater.sources.log import stream_log_files
    from tidewater.streaming import ingest

    target = derby()
    store = jdbc.OffsetStore(spark, target)
    store.commit("order-count", "orders", {}, {0: 1})
    marks = spark.createDataFrame([("orders", 0, 3)], "topic string, partition int, earliest_offset bigint")
    write_batches(f"{scratch}/in", [[msg("orders", i, f"n,{i}", seconds=i) for i in range(3, 6)]],
                  LOG_SCHEMA)
    job = ingest.LogBatchJob(store, "order-count", "orders", on_expired="fail", marks=marks)
    with pytest.raises(Exception, match="order-count/orders/0"):
        run(ingest.resumable_count(stream_log_files(spark, f"{scratch}/in", 1), job, target,
                                   "counts", f"{scratch}/c", trigger={"availableNow": True}))
    assert store.load("order-count", "orders") == {0: 1}
    from tidewater.sources.jdbc import read_table
    assert read_table(spark, target, jdbc.q("counts")).count() == 0


def test_command_line_runner(spark, sf, scratch):
    from tidewater.__main__ import available, main

    assert {"word_count_per_batch", "ingest_transactional", "group_tsv_lines"} <= set(available())
    main(["sink_lines", sf, "--output", f"{scratch}/lines", "--format", "text"])
    text = spark.read.text(f"{scratch}/lines").collect()
    assert text and all("===》" in r.value for r in text)
    main(["land_topic_raw", sf, "--output", f"{scratch}/raw", "--partition-by", "topic"])
    parts = {d for d in os.listdir(f"{scratch}/raw") if d.startswith("topic=")}
    assert parts == {"topic=words", "topic=orders", "topic=ledger"}


def test_checkpoint_locations_come_from_the_session(spark):
    from tidewater.session import checkpoint_location, checkpoint_root

    root = checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    assert checkpoint_location(spark, "wc") == f"{root}/wc"
