"""Histories, latest records, sessions, repeated bookings and hourly totals against plain Python."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict
from decimal import Decimal

import pytest

from tests import brute
from tests.conftest import assert_same, plain_rows, rows_of
from tidewater.operators.histories import sessions, versions
from tidewater.plans import lines, log, orders

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def fields(record):
    found = brute.comma_fields(brute.text(record["value"])) if record["value"] is not None else []
    return found if len(found) > 1 else None


def name_history(folder):
    at_once = {}
    for r in brute.records(folder, "orders"):
        if fields(r):
            key = fields(r)[1], r["timestamp"]
            at_once[key] = max(at_once.get(key, (-1,)), (r["partition"], r["offset"], fields(r)[0]))
    by_id = defaultdict(list)
    for (order, time), (*_, name) in sorted(at_once.items()):
        if not by_id[order] or by_id[order][-1][1] != name:
            by_id[order].append((time, name))
    return [(order, i + 1, name, time, own[i + 1][0] if i + 1 < len(own) else None)
            for order, own in by_id.items() for i, (time, name) in enumerate(own)]


def double_bookings(folder):
    by_id = defaultdict(list)
    for r in brute.records(folder, "ledger"):
        if fields(r):
            by_id[fields(r)[1]].append(r)
    return [(i, len(own), len({r["value"] for r in own}), min(r["timestamp"] for r in own), max(r["timestamp"] for r in own))
            for i, own in by_id.items() if len(own) > 1]


def compacted(folder):
    last = {}
    for r in brute.records(folder):
        key = r["topic"], r["partition"], r["key"]
        if r["key"] is not None and (key not in last or last[key]["offset"] < r["offset"]):
            last[key] = r
    return [(*key, r["offset"], r["value"], r["timestamp"]) for key, r in last.items() if r["value"] is not None]


def source_sessions(folder):
    times = defaultdict(list)
    for r in brute.records(folder, "words"):
        if r["key"] is not None:
            times[r["key"]].append(r["timestamp"])
    out = []
    for key, own in times.items():
        own.sort()
        first = 0
        for i in range(1, len(own) + 1):
            if i == len(own) or own[i] - own[i - 1] >= dt.timedelta(seconds=60):
                out.append((key, own[first], own[i - 1], i - first))
                first = i
    return out


def station(value):
    part = [x.strip(" \r") for x in value.split("\t")]
    fine = len(part) > 2 and part[0] and re.fullmatch("([01][0-9]|2[0-3]):[0-5][0-9]", part[1]) and re.fullmatch(
        r"-?[0-9]+(\.[0-9]{1,2})?", part[2])
    return (part[0], int(part[1][:2]), Decimal(part[2])) if fine else None


def station_totals(folder):
    out = defaultdict(lambda: [Decimal("0.00"), 0])
    for x in brute.load(folder, "tsv_lines"):
        if found := station(x["value"]):
            own = out[found[:2]]
            own[:] = own[0] + found[2], own[1] + 1
    return [(*key, *own) for key, own in out.items()]


CASES = [(orders.order_name_history, name_history), (orders.ledger_double_bookings, double_bookings),
         (log.compact_topics, compacted), (log.source_sessions, source_sessions), (lines.station_hour_totals, station_totals),
         (lines.unreadable_station_lines,
          lambda folder: [(x["value"],) for x in brute.load(folder, "tsv_lines") if not station(x["value"])])]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,expected", CASES, ids=[query.__name__ for query, _ in CASES])
def test_query_matches_python(spark, data_root, folder, query, expected):
    path = f"{data_root}/{folder}"
    assert_same(rows_of(query(spark, path)), plain_rows(expected(path)))


@pytest.mark.parametrize("block", ["1 second", "3 seconds", "1 hour"])
def test_versions_join_across_stretches(spark, block):
    names = "AABACCCAD"
    rows = [("x", name, 0, i, START + dt.timedelta(seconds=i + 1)) for i, name in enumerate(names)]
    rows += [("x", "no", 0, 99, rows[0][4]), ("x", "A", 1, 5, rows[0][4])]  # equal times: the higher partition counts
    table = spark.createDataFrame(rows, "orderid string, name string, partition int, offset long, timestamp timestamp")
    found = versions(table, block=block).orderBy("version").collect()
    second = lambda t: None if t is None else int(t.timestamp() - START.timestamp())
    assert [(x.version, x.name, second(x.valid_from), second(x.valid_to)) for x in found] == [
        (1, "A", 1, 3), (2, "B", 3, 4), (3, "A", 4, 5), (4, "C", 5, 8), (5, "A", 8, 9), (6, "D", 9, None)]


def test_sessions_end_after_a_whole_gap(spark):
    times = spark.createDataFrame([("a", START + dt.timedelta(seconds=s)) for s in (120, 0, 119, 59)], "key string, timestamp timestamp")
    found = sessions(times).orderBy("session_start").collect()
    assert [(int(x.session_start.timestamp() - START.timestamp()), int(x.session_end.timestamp() - START.timestamp()), x.n)
            for x in found] == [(0, 59, 2), (119, 120, 2)]
