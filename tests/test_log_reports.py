"""Rising words, the word index, name races, rewound groups and sparse slices against plain Python."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter, defaultdict

import pytest

from tests import brute
from tests.conftest import assert_same, plain_rows, rows_of
from tidewater.operators import offsets as off
from tidewater.operators import words as word_operators
from tidewater.operators.keyed import slice_by_position
from tidewater.operators.orders import reconcile
from tidewater.operators.words import find_records
from tidewater.plans import offsets, orders, tables, words
from tidewater.sinks.tables import save_bucketed

TEN = 600 * brute.EPOCH_US
MOMENT = dt.datetime(2026, 3, 2, 3, tzinfo=dt.timezone.utc)


def rising(folder):
    counts = defaultdict(Counter)
    for r in brute.records(folder, "words"):
        counts[brute.bucket(brute.micros(r["timestamp"]), TEN)].update(brute.space_tokens(brute.text(r["value"])))
    out = []
    for start, own in counts.items():
        before = counts.get(start - TEN)
        if before:
            found = sorted((-(n - before[w]) ** 2 / (n + before[w]), w.encode(), w) for w, n in own.items() if n > before[w])
            out += [(start, i + 1, w, own[w], before[w], -s) for i, (s, _, w) in enumerate(found[:10])]
    return out


def index(folder):
    found = defaultdict(Counter)
    for r in brute.records(folder, "words"):
        for w in brute.space_tokens(brute.text(r["value"])):
            if w:
                found[w, r["partition"]][r["offset"]] += 1
    return [(*key, sorted(own), sum(own.values())) for key, own in found.items()]


def races(folder):
    last = defaultdict(dict)
    for r in sorted(brute.records(folder, "orders"), key=lambda r: r["offset"]):
        parts = brute.comma_fields(brute.text(r["value"])) if r["value"] is not None else []
        if len(parts) > 1:
            last[parts[1]][r["partition"]] = (r["timestamp"], r["partition"], parts[0])
    return [(order, len(own), sorted({x[2] for x in own.values()}, key=str.encode), max(own.values())[2])
            for order, own in last.items() if len({x[2] for x in own.values()}) > 1]


def rewound(folder):
    marks = {(r["topic"], r["partition"]): r["earliest_offset"] for r in brute.load(folder, "retention_marks")}
    log = defaultdict(list)
    for r in brute.records(folder):
        log[r["topic"], r["partition"]].append((r["offset"], r["timestamp"]))
    out = []
    for r in brute.load(folder, "consumer_offsets"):
        if r["group_id"] == "order-upsert":
            key, old = (r["topic"], r["partition"]), r["next_offset"]
            new = max(min([old, *(o for o, t in log[key] if t >= MOMENT)]), marks.get(key, 0))
            out.append((*key, old, new, sum(new <= o < old for o, _ in log[key])))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,expected", [(words.trending_words, rising), (words.word_index, index),
                                            (orders.order_name_races, races), (offsets.rewind_group_to_time, rewound)])
def test_query_matches_python(spark, data_root, folder, query, expected):
    path = f"{data_root}/{folder}"
    assert_same(rows_of(query(spark, path)), plain_rows(expected(path)))


def test_records_are_found_from_the_written_index(spark, data_root):
    folder = f"{data_root}/sf0.001"
    save_bucketed(words.word_index(spark, folder), "word_index_of_a_test", "word", 4)
    texts = {(r["partition"], r["offset"]): set(brute.space_tokens(brute.text(r["value"]))) for r in brute.records(folder, "words")}
    common = [w for w, _ in Counter(w for own in texts.values() for w in own if w).most_common(3)]
    for wanted in (common[:1], common[:2], common, [common[0], common[0]], [common[0], "no such word"]):
        found = find_records(spark.table("word_index_of_a_test"), wanted)
        assert rows_of(found) == sorted(key for key, own in texts.items() if own.issuperset(wanted))


def test_the_word_index_is_built_in_tasks_of_bounded_size(spark, data_root, monkeypatch):
    folder = f"{data_root}/sf0.01"
    size = sum(len(r["value"] or b"") for r in brute.load(folder, "message_log") if r["topic"] == "words")
    monkeypatch.setattr(words, "INDEX_TASK_BYTES", size // 20)
    monkeypatch.setattr(word_operators, "INDEX_BLOCK_BITS", 6)
    found = words.word_index(spark, folder)
    blocks = re.findall(r"hashpartitioning\(partition#\d+, block#\w+, (\d+)\)", found._jdf.queryExecution().toString())
    assert blocks and min(map(int, blocks)) >= 20
    assert_same(rows_of(found), plain_rows(index(folder)))


def test_a_rewound_group_reads_on_from_its_new_positions(spark, data_root):
    folder = f"{data_root}/sf0.01"
    log, stored, marks = (tables.table(spark, folder, x) for x in ("message_log", "consumer_offsets", "retention_marks"))
    new = off.rewind(log, stored, marks, "order-upsert", MOMENT)
    table = off.rewound_table(stored, new, "order-upsert")
    others = "group_id <> 'order-upsert'"
    assert_same(rows_of(table.where(others)), rows_of(stored.where(others).select(table.columns)))
    starts = off.start_offsets(table, marks, "order-upsert", "orders")
    assert rows_of(starts) == rows_of(new.select("topic", "partition", "new_offset"))
    again = off.rewind(log, table, marks, "order-upsert", MOMENT)
    assert again.where("old_offset <> new_offset").count() == 0


def test_entries_that_a_table_lacks_or_repeats(spark):
    frame = lambda rows: spark.createDataFrame(rows, "name string, id string")
    logged = frame([("a", "1"), ("a", "1"), ("b", "2"), ("c", "3"), ("c", "3 "), (None, "4")])
    landed = frame([("a", "1"), ("b", "2"), ("b", "2"), ("c", "3"), ("x", "9")])
    assert rows_of(reconcile(logged, landed, ["name", "id"])) == plain_rows(
        [("a", "1", 2, 1), ("b", "2", 1, 2), ("c", "3 ", 1, 0), (None, "4", 1, 0)])


@pytest.mark.parametrize("block", [1 << 16, 1 << 12])
def test_slices_of_ids_spread_over_64_bits(spark, block):
    draw = random.Random(5)
    ids = [draw.randrange(-2 ** 63, 2 ** 63) for _ in range(500)] + list(range(-3, 4)) + [2 ** 63 - 1, -2 ** 63]
    found = slice_by_position(spark.createDataFrame([(i,) for i in set(ids)], "id long"), "id", 7, block)
    order = sorted(set(ids))
    assert rows_of(found.select("id", "slice_id")) == [(x, ((i + 1) * 7 - 1) // len(order)) for i, x in enumerate(order)]
