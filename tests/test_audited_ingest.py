"""The ingest that accounts for every record, and the upsert statements behind it."""

from __future__ import annotations

from collections import Counter

import pytest

from tests import brute
from tests.conftest import assert_same, plain_rows, rows_of
from tests.streams import write_batches
from tests.test_streaming_ingest import LOG_SCHEMA, crash, derby, msg, run, table_rows
from tidewater.plans.orders import ingest_orders_audited as audited_query
from tidewater.sinks import jdbc
from tidewater.sources.jdbc import JdbcTarget
from tidewater.sources.log import stream_log_files
from tidewater.streaming import ingest


def reason(value: bytes | None) -> str | None:
    text = brute.text(value)
    if text is None:
        return "null"
    if "," not in text:
        return "no_comma"
    return None if len(brute.comma_fields(text)) > 1 else "missing_field"


def accounted(records: list[dict]) -> list[tuple]:
    """Counts per partition, worked out record by record."""
    last, by_part = {}, {}
    for r in records:
        own = by_part.setdefault(r["partition"], [])
        own.append((r["offset"], reason(r["value"])))
        if own[-1][1] is None:
            key = brute.comma_fields(brute.text(r["value"]))[1], r["partition"]
            last[key] = max(last.get(key, (-1,)), (r["offset"], r["timestamp"]))
    best = {}
    for (order, part), (_, time) in last.items():
        best[order] = max(best.get(order, (time, -1)), (time, part))
    won = Counter(part for _, part in best.values())
    out = []
    for part, own in by_part.items():
        n = Counter(x for _, x in own)
        out.append((part, min(own)[0], max(own)[0] + 1, len(own), n["null"], n["no_comma"], n["missing_field"],
                    won[part], n[None] - won[part]))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_counts_of_all_records_read(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    found = rows_of(audited_query(spark, path))
    assert all(x[3] == sum(x[4:]) for x in found)
    assert_same(found, plain_rows(accounted(brute.read(path, "order-upsert", "orders", "clamp", "earliest"))))


# Made-up orders: two partitions, some malformed, one payload that is no valid UTF-8.
LOG = [msg("orders", 0, "ann,1", seconds=1), msg("orders", 1, None), msg("orders", 2, "no comma"), msg("orders", 4, "cy,2", seconds=2),
       msg("orders", 7, "bo,1", partition=1, seconds=9), msg("orders", 8, "a,", partition=1), msg("orders", 9, "dee,2", seconds=3),
       msg("orders", 10, "eve,3 ", seconds=4), msg("orders", 11, "eve,3", seconds=5), {**msg("orders", 12, ""), "value": b"\xff\x00"}]


def start(spark, source, checkpoint, target, store, quarantine, before_commit=None):
    job = ingest.LogBatchJob(store, "order-upsert", "orders", before_commit=before_commit)
    return ingest.ingest_orders_audited(stream_log_files(spark, source, 1), job, target, "myorders", quarantine, checkpoint,
                                        trigger={"availableNow": True})


@pytest.mark.parametrize("fault", ["none", "before the upsert", "before the audit", "before the positions"])
def test_a_crash_between_two_writes_changes_nothing_after_the_replay(spark, scratch, monkeypatch, fault):
    target, quarantine = derby(), f"{scratch}/quarantine"
    store = jdbc.OffsetStore(spark, target)
    write_batches(f"{scratch}/in", [LOG[:5], LOG[5:]], LOG_SCHEMA)
    go = lambda checkpoint, **more: run(start(spark, f"{scratch}/in", f"{scratch}/{checkpoint}", target, store, quarantine, **more))
    if fault != "none":
        with monkeypatch.context() as patch, pytest.raises(Exception):
            if fault == "before the upsert":
                patch.setattr(ingest, "_upsert_orders", lambda *_: crash(0))
            if fault == "before the audit":
                patch.setattr(ingest.orders, "account", lambda *_: crash(0))
            go("c", **({"before_commit": crash} if fault == "before the positions" else {}))
        assert store.load("order-upsert", "orders") == {}
    go("c")
    go("another-checkpoint")  # reads everything again, from positions that are past it
    assert table_rows(spark, target, "myorders") == [("1", "bo"), ("2", "dee"), ("3", "eve"), ("3 ", "eve")]
    kept = spark.read.parquet(quarantine).select("partition", "offset", "reason", "value").orderBy("partition", "offset").collect()
    assert [(*x[:3], None if x[3] is None else bytes(x[3])) for x in kept] == [
        (0, 1, "null", None), (0, 2, "no_comma", b"no comma"), (0, 12, "no_comma", b"\xff\x00"), (1, 8, "missing_field", b"a,")]
    assert store.load("order-upsert", "orders") == {0: 13, 1: 9}
    counts = table_rows(spark, target, "myorders_audit")
    assert counts == sorted(plain_rows(accounted(LOG[:5]) + accounted(LOG[5:])))


def test_ids_that_differ_in_a_trailing_space_stay_apart(spark):
    target, columns = derby(), {"id": "VARCHAR(20)", "name": "VARCHAR(20)"}
    rows = spark.createDataFrame([("k", "same"), ("k ", "same")], "id string, name string")
    for _ in range(2):
        jdbc.upsert(rows, target, "t", ["id"], columns)
    assert table_rows(spark, target, "t") == [("k", "same"), ("k ", "same")]


def test_statements_for_mysql():
    columns = {"id": "VARCHAR(1024)", "part": "INTEGER", "at": "BIGINT", "name": "VARCHAR(32000)", "ts": "TIMESTAMP"}
    exact = "CHARACTER SET utf8mb4 COLLATE utf8mb4_0900_bin"
    assert jdbc.create_table_sql("t", columns, ["id", "part"], mysql=True) == (
        f'CREATE TABLE "t" ("id" VARCHAR(768) {exact} NOT NULL, "part" INTEGER NOT NULL, "at" BIGINT, '
        f'"name" LONGTEXT {exact}, "ts" DATETIME(6), PRIMARY KEY ("id", "part"))')
    small = {"id": "VARCHAR(9)", "at": "BIGINT", "n": "BIGINT"}
    assert jdbc.merge_sql("t", "s", ["id"], small, add=["n"], mysql=True) == (
        'INSERT INTO "t" ("id", "at", "n") SELECT "id", "at", "n" FROM "s" '
        'ON DUPLICATE KEY UPDATE "t"."at" = VALUES("at"), "t"."n" = "t"."n" + VALUES("n")')
    assert jdbc.merge_sql("t", "s", ["id"], small, newer="at", mysql=True).endswith(
        'UPDATE "t"."n" = IF(VALUES("at") > "t"."at", VALUES("n"), "t"."n"), "t"."at" = IF(VALUES("at") > "t"."at", VALUES("at"), "t"."at")')
    assert jdbc.distinct_sql("s", {"id": "VARCHAR(9)"}, mysql=True) == (
        'SELECT d."id" FROM (SELECT DISTINCT s."id" AS "id", CAST(s."id" AS BINARY) AS "exact_0" FROM "s" s) d')
    target = JdbcTarget("jdbc:mysql://host/db", {"user": "u"})
    assert "ANSI_QUOTES" in target.options["sessionVariables"] and target.options["user"] == "u"
    assert JdbcTarget("jdbc:derby:memory:x").options == {}
