"""Folds and sliding sums over keyed values that arrive over time."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tests.conftest import assert_same, plain_rows, rows_of
from tests.streams import split_evenly, write_batches
from tidewater.operators.folding import credit_fold, fold_batches, sum_fold
from tidewater.operators.keyed import sliding_sum_by_key
from tidewater.plans import keyed as plans
from tidewater.streaming.state import interval_fold

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
SCHEMA = "k string, v bigint, received_at timestamp"


def arrived(spark, rows):
    return spark.createDataFrame([(k, v, START + dt.timedelta(seconds=s)) for k, v, s in rows], SCHEMA)


def micros(time) -> int:
    return int((time - dt.datetime(1970, 1, 1, tzinfo=time.tzinfo)).total_seconds() * 1_000_000 + 0.5)


def credits(rows) -> dict:
    """The state of each key after all batches, one after the other."""
    batches = defaultdict(list)
    for x in rows:
        if x["v"] is not None:
            batches[micros(x["received_at"]) // 2_000_000, x["k"]].append(x["v"])
    state = {}
    for (_, key), values in sorted(batches.items(), key=lambda x: x[0][0]):
        state[key] = state.get(key, 0) + sum(values)
        if state[key] < 0:
            del state[key]
    return state


def test_fold_forgets_a_key_and_starts_afresh(spark):
    rows = [("a", 1, 0), ("a", -3, 1), ("a", 5, 1.9), ("a", -4, 2), ("a", 2, 4), ("a ", 7, 4), (None, 1, 0), (None, None, 9),
            ("b", None, 1), ("c", 2**53 + 1, 0), ("c", None, 0), ("d", 1, 0), ("d", -2, 2)]
    table = arrived(spark, rows)
    fold = lambda df, state=None: fold_batches(df, "k", "v", "received_at", credit_fold, state=state)
    assert dict(rows_of(fold(table.where("received_at < '2026-03-02 00:00:02'")))) == {"a": 3, None: 1, "c": 2**53 + 1, "d": 1}
    expected = {"a": 2, "a ": 7, None: 1, "c": 2**53 + 1}
    assert dict(rows_of(fold(table))) == expected
    earlier = fold(table.where("received_at < '2026-03-02 00:00:02'"))
    assert dict(rows_of(fold(table.where("received_at >= '2026-03-02 00:00:02'"), earlier))) == expected
    assert fold(table.limit(0)).count() == 0


def test_fold_takes_any_function_and_never_wraps(spark):
    def longest_batch(chunks, old):
        return max(old or "", "x" * sum(map(len, chunks)), key=len)

    table = arrived(spark, [("a", i, i // 7) for i in range(50)] + [("b", 2**62, 0), ("b", 2**62, 1)])
    found = fold_batches(table.where("k = 'a'"), "k", "v", "received_at", longest_batch, state_type="string")
    assert rows_of(found) == [("a", "x" * 14)]
    with pytest.raises(Exception, match="(?i)overflow|too large|int64|too big"):
        fold_batches(table, "k", "v", "received_at", sum_fold).collect()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fold_of_the_whole_stream(spark, data_root, folder):
    rows = pq.read_table(f"{data_root}/{folder}/keyed_stream.parquet").to_pylist()
    assert dict(rows_of(plans.keyed_state_fold(spark, f"{data_root}/{folder}"))) == credits(rows)


def test_streamed_fold_survives_restarts_within_a_batch(spark, data_root, scratch):
    table = pq.read_table(f"{data_root}/sf0.001/keyed_stream.parquet").sort_by("seq")
    parts, latest = split_evenly(table.to_pylist(), 5), {}

    def keep(batch, _):
        latest.update({x.k: x.state for x in batch.collect()})

    for cut in (slice(0, 2), slice(2, 5)):  # a stop between, most likely within an interval
        write_batches(f"{scratch}/in", parts[cut], table.schema, start=cut.start)
        stream = spark.readStream.schema(spark.read.parquet(f"{scratch}/in").schema).option(
            "maxFilesPerTrigger", 1).parquet(f"{scratch}/in")
        query = (interval_fold(stream, "k", "v", "received_at", credit_fold).writeStream.outputMode("update")
                 .option("checkpointLocation", f"{scratch}/checkpoint").foreachBatch(keep).trigger(availableNow=True).start())
        query.awaitTermination()
    assert {k: v for k, v in latest.items() if v is not None} == credits(table.to_pylist())


def test_sliding_sums(spark):
    table = arrived(spark, [("a", 1, 1), ("a", 2, 3), ("a", 3, 5), ("a", 4, 7), (None, None, 0)])
    found = {(micros(x.window_start) // 1_000_000 - int(START.timestamp()), x.k): (x.total, x.n) for x in
             sliding_sum_by_key(table, "received_at", "k", "v", "6 seconds", "4 seconds").collect()}
    assert found == {(-2, "a"): (3, 2), (2, "a"): (9, 3), (6, "a"): (4, 1), (-2, None): (None, 0)}
    # A pane may leave 64 bits as long as its windows don't.
    large = [("a", 2**62, 2), ("a", 2**62, 3), ("a", -2**62, 5)]
    totals = sliding_sum_by_key(arrived(spark, large), "received_at", "k", "v", "6 seconds", "4 seconds")
    assert totals.where("window_start = '2026-03-02 00:00:02'").collect()[0].total == 2**62
    with pytest.raises(Exception, match="overflow"):
        totals.collect()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sliding_sums_of_the_whole_stream(spark, data_root, folder):
    sums = defaultdict(lambda: [None, 0])
    for x in pq.read_table(f"{data_root}/{folder}/keyed_stream.parquet").to_pylist():
        at = micros(x["received_at"])
        end = at - at % 4_000_000 + 4_000_000
        for e in (end, end + 4_000_000):
            if e - 6_000_000 <= at:
                own = sums[e, x["k"]]
                if x["v"] is not None:
                    own[:] = [(own[0] or 0) + x["v"], own[1] + 1]
    found = plans.sliding_sum_by_key(spark, f"{data_root}/{folder}").selectExpr("unix_micros(window_end)", "k", "total", "n")
    assert_same(rows_of(found), plain_rows((e, k, *own) for (e, k), own in sums.items()))
