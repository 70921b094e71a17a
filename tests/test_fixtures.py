"""Small hand-built inputs with known answers, odd rows included."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidewater.functions.fields import malformed_reason
from tidewater.functions.split import split_space, split_whitespace
from tidewater.operators import keyed, lines, log_profile, offsets, orders, words
from tests import brute


def pairs(spark, rows, ddl="k string, v bigint"):
    return spark.createDataFrame(rows, ddl)


def as_dict(df, k="k"):
    return {r[k]: tuple(r[c] for c in df.columns if c != k) for r in df.collect()}


def test_two_level_aggregate_depends_on_slices(spark):
    rows = [(0, "a", 1), (0, "b", 2), (0, "b", 3), (1, "a", 3), (1, "b", 4), (1, "a", 5)]
    df = pairs(spark, rows, "slice_id int, k string, v bigint")
    assert as_dict(keyed.two_level_aggregate(df, "slice_id")) == {"a": (6,), "b": (7,)}
    one = df.withColumn("slice_id", F.lit(0))
    assert as_dict(keyed.two_level_aggregate(one, "slice_id")) == {"a": (5,), "b": (4,)}
    neg = pairs(spark, [(0, "x", -5), (1, "x", 2), (1, "y", None)], "slice_id int, k string, v bigint")
    assert as_dict(keyed.two_level_aggregate(neg, "slice_id")) == {"x": (2,)}


def test_sum_count_and_means(spark):
    df = pairs(spark, [("coffee", 1), ("coffee", 2), ("panda", 3), ("coffee", 9),
                       (None, 4), ("n", None)])
    assert as_dict(keyed.sum_count_by_key(df)) == {"coffee": (12, 3), "panda": (3, 1), None: (4, 1)}
    assert as_dict(keyed.truncated_mean_by_key(df)) == {"coffee": (4.0,), "panda": (3.0,), None: (4.0,)}
    t = pairs(spark, [("p", 1), ("p", 2), ("q", -3), ("q", -4)])
    assert as_dict(keyed.truncated_mean_by_key(t)) == {"p": (1.0,), "q": (-3.0,)}
    assert as_dict(keyed.mean_by_key(t)) == {"p": (1.5,), "q": (-3.5,)}
    a, b = t.filter("v > 0"), t.filter("v < 0")
    merged = keyed.merge_sum_counts(keyed.sum_count_by_key(a), keyed.sum_count_by_key(b))
    assert as_dict(merged) == as_dict(keyed.sum_count_by_key(t))


def test_sum_overflow_is_an_error(spark):
    import pytest
    df = pairs(spark, [("k", 2**62), ("k", 2**62), ("j", -2**62), ("j", -2**62), ("j", -1)])
    ansi = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            for agg in (keyed.sum_by_key, keyed.sum_count_by_key):
                with pytest.raises(Exception, match="overflow"):
                    agg(df).collect()
            with pytest.raises(Exception, match="overflow"):
                keyed.scale(pairs(spark, [(1, 2**62)], "pair_id bigint, v bigint")).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", ansi)


def test_scale_overflow_is_an_error(spark):
    import pytest
    df = spark.createDataFrame([(1, 2**62)], "pair_id bigint, v bigint")
    with pytest.raises(Exception):
        keyed.scale(df).collect()


def test_collect_keeps_duplicates_sorted(spark):
    df = pairs(spark, [("k", 200), ("k", 100), ("k", 100), ("z", None)])
    assert as_dict(keyed.collect_by_key(df)) == {"k": ([100, 100, 200], 3), "z": ([], 1)}


def test_scale_and_slices(spark):
    df = spark.range(1, 11).select(F.col("id").alias("pair_id"), F.col("id").alias("v"))
    assert [r.v_scaled for r in keyed.scale(df).orderBy("pair_id").collect()] == list(range(10, 101, 10))
    sliced = keyed.slice_by_position(spark.range(2).withColumnRenamed("id", "pair_id"), "pair_id", 4)
    assert sorted(tuple(r) for r in sliced.collect()) == [(0, 1), (1, 3)]
    six = keyed.slice_by_position(spark.range(6).withColumnRenamed("id", "pair_id"), "pair_id", 2,
                                  block_size=2)
    assert [r.slice_id for r in six.orderBy("pair_id").collect()] == [0, 0, 0, 1, 1, 1]


# Made-up lines for the split rule: leading, trailing and doubled separators, tabs, CR.
SPLIT_CASES = [("", [""], [""]), (" ", [], []), (" a", ["", "a"], ["", "a"]), ("a ", ["a"], ["a"]),
               ("a  b", ["a", "", "b"], ["a", "b"]), ("a\tb", ["a\tb"], ["a", "b"]),
               ("a\r", ["a\r"], ["a"]), ("x y", ["x y"], ["x y"]), (None, None, None)]


def test_split_rule(spark):
    df = spark.createDataFrame([(s,) for s, _, _ in SPLIT_CASES], "s string")
    got = df.select(split_space("s").alias("sp"), split_whitespace("s").alias("ws")).collect()
    for (s, sp, ws), r in zip(SPLIT_CASES, got):
        assert (r.sp, r.ws) == (sp, ws), s


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet="a ,\t\n\x0b", max_size=6), min_size=1, max_size=20))
def test_split_matches_jvm_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = df.select(split_space("s"), split_whitespace("s"), F.split("s", ",", -1)).collect()
    for t, r in zip(texts, got):
        assert r[0] == brute.java_split(t, " ")
        assert r[1] == brute.java_split(t, brute.WS)


def test_order_parsing(spark):
    # Made-up order messages, well-formed and malformed.
    cases = ["a,1", "a,1,x", "a, 1", ",7", "a,,c", "o'neil,2", "a,", ",", "a", "", None]
    df = spark.createDataFrame([(i, c.encode() if c is not None else None) for i, c in enumerate(cases)],
                               "offset bigint, value binary").withColumn("partition", F.lit(0)) \
        .withColumn("topic", F.lit("orders"))
    parsed = {r.offset: (r.name, r.orderid) for r in orders.parse_orders(df).collect()}
    assert parsed == {0: ("a", "1"), 1: ("a", "1"), 2: ("a", " 1"), 3: ("", "7"), 4: ("a", ""),
                      5: ("o'neil", "2")}
    reasons = {r.offset: r.reason for r in orders.quarantine(df).collect()}
    assert reasons == {6: "missing_field", 7: "missing_field", 8: "no_comma", 9: "no_comma",
                       10: "null"}
    kept = {r.offset for r in orders.filter_contains(df).collect()}
    assert kept == {0, 1, 2, 3, 4, 5, 6, 7}
    assert df.select(malformed_reason(F.lit("x,y"))).first()[0] is None


def test_group_tsv_sample(spark):
    text = "1\t12:01\t100\n1\t12:02\t200\n1\t12:50\t100\n2\t12:50\t100\n3\t13:01\t200"
    extra = ["1\t12:01\t100", "x\ty", "a\tb\t\t", "4\t9\t5\r"]
    df = spark.createDataFrame([(s,) for s in text.split("\n") + extra], "value string")
    got = {r.key: (r.vals, r.n) for r in lines.group_tsv(df).collect()}
    assert got == {"1_12:01": (["100", "100"], 2), "1_12:02": (["200"], 1),
                   "1_12:50": (["100"], 1), "2_12:50": (["100"], 1), "3_13:01": (["200"], 1),
                   "4_9": (["5\r"], 1)}
    assert sorted(r.value for r in lines.malformed_lines(df).collect()) == ["a\tb\t\t", "x\ty"]
    text_lines = sorted(r.value for r in lines.list_lines(lines.group_tsv(df)).collect())
    assert "1_12:01:List(100, 100)" in text_lines


def test_arrow_lines_print_like_the_jvm(spark):
    df = spark.createDataFrame([("a", 4.0), ("b", -3.0), ("c", 12345678.0), (None, -2.5e9)],
                               "k string, mean double")
    got = {r.k: r.line for r in lines.arrow_lines(df).collect()}
    assert got == {"a": "a===》4.0", "b": "b===》-3.0", "c": "c===》1.2345678E7",
                   None: "null===》-2.5E9"}


def test_word_counts_and_top_k(spark):
    import datetime as dt
    base = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(base + dt.timedelta(seconds=s), t) for s, t in
            [(1, "hello you"), (1, "hello  me he"), (3, "you you"), (5, "b a"), (6, None)]]
    df = spark.createDataFrame(rows, "ts timestamp, value string")
    space = dict(words.word_count(df, "value", split_space).select("word", "n").collect())
    assert space == {"hello": 2, "you": 3, "me": 1, "he": 1, "": 1, "a": 1, "b": 1}
    ws = dict(words.word_count(df, "value", split_whitespace).select("word", "n").collect())
    assert "" not in ws and ws["you"] == 3
    per = words.word_count_per_interval(df, "ts", "value", split_space, "4 seconds")
    top = words.top_words(per, ["batch_start"], 2).orderBy("batch_start", "rank").collect()
    assert [(r.rank, r.word, r.n) for r in top] == [(1, "you", 3), (2, "hello", 2),
                                                    (1, "a", 1), (2, "b", 1)]


def log_frame(spark, rows):
    return spark.createDataFrame(rows, "topic string, partition int, offset bigint, "
                                       "timestamp timestamp, key binary, value binary")


def test_offsets_clamp_and_commit(spark):
    offs = spark.createDataFrame([("g", "t", 0, 100), ("g", "t", 1, 2000), ("g", "t", 2, 500),
                                  ("h", "t", 0, 7)],
                                 "group_id string, topic string, partition int, next_offset bigint")
    marks = spark.createDataFrame([("t", 0, 500), ("t", 1, 500)],
                                  "topic string, partition int, earliest_offset bigint")
    got = {(r.group_id, r.partition): (r.next_offset, r.clamped)
           for r in offsets.clamp_positions(offs, marks).collect()}
    assert got[("g", 0)] == (500, True) and got[("g", 1)] == (2000, False)
    assert got[("g", 2)] == (500, False)
    import datetime as dt
    ts = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    log = log_frame(spark, [("t", 0, o, ts, None, b"x") for o in range(5, 10)] +
                    [("t", 3, 1, ts, None, None), ("t", 3, 1, ts, None, None)])
    table = {(r.group_id, r.partition): r.next_offset
             for r in offsets.commit_after_read(log, offs, "g", "t").collect()}
    assert table == {("g", 0): 100, ("g", 1): 2000, ("g", 2): 500, ("g", 3): 2, ("h", 0): 7}
    read = offsets.stream_resume(log, offs, marks, "g", "t")
    assert read.count() == 1
    none = offsets.stream_from_offsets(log, offs.filter("partition = 1"), marks, "g", "t")
    assert none.count() == 0


def test_log_profiles_on_a_tiny_log(spark):
    import datetime as dt
    t0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [("w", 0, 10, t0, b"k", b"ab"), ("w", 0, 11, t0 + dt.timedelta(seconds=30), None, None),
            ("w", 0, 15, t0 + dt.timedelta(seconds=5), b"k", b"c"),
            ("w", 0, 15, t0 + dt.timedelta(seconds=5), b"k", b"c")]
    log = log_frame(spark, rows).withColumn("timestampType", F.lit(0))
    prof = log_profile.partition_profile(log).first()
    assert (prof.records, prof.deliveries, prof.null_values, prof.value_bytes) == (3, 4, 1, 3)
    gaps = [tuple(r)[2:] for r in log_profile.offset_gaps(log, block_size=4).collect()]
    assert gaps == [(12, 15, 3)]
    late = log_profile.late_arrivals(log, block_size=4).collect()
    assert [(r.offset, r.lateness_us) for r in late] == [(15, 25_000_000)]
    dup = log_profile.duplicate_deliveries(log).collect()
    assert [(r.offset, r.copies) for r in dup] == [(15, 2)]
    skew = log_profile.key_skew_profile(log).first()
    assert (skew.records, skew.null_keys, skew.distinct_keys_estimate) == (3, 1, 1.0)
    assert abs(skew.top_key_share - 2 / 3) < 1e-9


def test_blocked_scans_match_plain_windows(spark):
    import random

    from pyspark.sql import Window

    from tidewater.operators import ordered

    rng = random.Random(7)
    rows = []
    for g in range(3):
        offs = sorted(rng.sample(range(0, 400), 120))
        rows += [(g, o, rng.randint(0, 50)) for o in offs]
    df = spark.createDataFrame(rows, "g int, o bigint, t bigint")
    w = Window.partitionBy("g").orderBy("o")
    plain_pos = {(r.g, r.o): r.p for r in df.select("g", "o", (F.row_number().over(w) - 1).alias("p")).collect()}
    plain_max = {(r.g, r.o): r.m for r in df.select(
        "g", "o", F.max("t").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("m")).collect()}
    for block in (2, 3, 16, 1000):
        got = {(r.g, r.o): r.pos for r in ordered.positions(df, "o", ["g"], block).collect()}
        assert got == plain_pos, block
        got = {(r.g, r.o): r.prior_max for r in ordered.prior_max(df, "t", "o", ["g"], block).collect()}
        assert got == plain_max, block
        gaps = sorted((r.g, r.prev, r.next) for r in ordered.successor_gaps(df, "o", ["g"], block).collect())
        by = {}
        for g, o, _ in rows:
            by.setdefault(g, []).append(o)
        expect = sorted((g, a, b) for g, os in by.items() for a, b in zip(os, os[1:]) if b > a + 1)
        assert gaps == expect, block


def test_strict_reads_fail_on_expired_positions(spark):
    import datetime as dt

    import pytest

    offs = spark.createDataFrame([("g", "t", 0, 2)],
                                 "group_id string, topic string, partition int, next_offset bigint")
    marks = spark.createDataFrame([("t", 0, 5)], "topic string, partition int, earliest_offset bigint")
    ts = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    log = log_frame(spark, [("t", 0, o, ts, None, b"x") for o in range(5, 8)])
    with pytest.raises(Exception, match="below the earliest"):
        offsets.stream_from_offsets(log, offs, marks, "g", "t").collect()
    with pytest.raises(Exception, match="below the earliest"):
        offsets.stream_resume(log, offs, marks, "g", "t", clamp=False).collect()
    assert offsets.stream_resume(log, offs, marks, "g", "t", clamp=True).count() == 3

