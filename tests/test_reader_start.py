"""Start positions of log readers, and readers opened with them."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest

from tests.conftest import rows_of
from tidewater.operators.offsets import start_documents
from tidewater.plans.offsets import reader_start_positions
from tidewater.sources.log import group_start, read_from_positions, reader_options, stream_log_files

POSITIONS = "group_id string, topic string, partition int, next_offset bigint"


def text_of(topics: dict) -> str:
    whole = {t: {str(p): topics[t][p] for p in sorted(topics[t])} for t in sorted(topics)}
    return json.dumps(whole, separators=(",", ":"), ensure_ascii=False)


def test_stored_clamped_missing_and_unknown_partitions(spark):
    log = spark.createDataFrame([("orders", p, o) for p in (0, 2, 10) for o in (5, 6)] + [('a"b', 1, 0), ("other", 0, 0)],
                                "topic string, partition int, offset bigint")
    stored = [("g", "orders", 0, 23), ("g", "orders", 10, 3), ("g", "orders", 7, 1), ("g", 'a"b', 1, 4), ("gone", "old", 0, 1)]
    marks = [("orders", 0, 20), ("orders", 10, 7), ("orders", 2, 9)]
    found = start_documents(log, spark.createDataFrame(stored, POSITIONS),
                            spark.createDataFrame(marks, "topic string, partition int, earliest_offset bigint"))
    assert rows_of(found) == [("g", 4, text_of({"orders": {0: 23, 2: -2, 10: 7}, 'a"b': {1: 4}}))]
    options = reader_options("server:1", group_start(found, "g"), max_offsets_per_trigger=5)
    assert json.loads(options["assign"]) == {"orders": [0, 2, 10], 'a"b': [1]} and "subscribe" not in options
    assert options["startingOffsets"] == group_start(found, "g") and options["maxOffsetsPerTrigger"] == "5"
    with pytest.raises(ValueError):
        group_start(found, "gone")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_all_groups_and_a_reader_opened(spark, data_root, scratch, folder):
    path = f"{data_root}/{folder}"
    log, stored, marks = (pq.read_table(f"{path}/{x}.parquet").to_pylist()
                          for x in ("message_log", "consumer_offsets", "retention_marks"))
    earliest = {(x["topic"], x["partition"]): x["earliest_offset"] for x in marks}
    own = {(x["group_id"], x["topic"], x["partition"]): x["next_offset"] for x in stored}
    present = {(x["topic"], x["partition"]) for x in log}
    expected = {}
    for group, topic in {x[:2] for x in own}:
        for t, part in present:
            if t == topic:
                at = own.get((group, t, part))
                at = -2 if at is None else max(at, earliest.get((t, part), at))
                expected.setdefault(group, {}).setdefault(t, {})[part] = at
    found = reader_start_positions(spark, path)
    assert rows_of(found) == sorted((g, sum(map(len, x.values())), text_of(x)) for g, x in expected.items())

    start = group_start(found, "order-upsert")
    stream = read_from_positions(stream_log_files(spark, path, glob="message_log.parquet"), start)
    query = (stream.select("topic", "partition", "offset").writeStream.format("memory").queryName(f"read_{folder[:2]}")
             .option("checkpointLocation", f"{scratch}/c").trigger(availableNow=True).start())
    query.awaitTermination()
    wanted = sorted((x["topic"], x["partition"], x["offset"]) for x in log
                    if x["offset"] >= expected["order-upsert"].get(x["topic"], {}).get(x["partition"], 2**63))
    assert sorted(map(tuple, spark.table(f"read_{folder[:2]}").collect())) == wanted
