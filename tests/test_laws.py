"""Laws that tie the queries together, checked on the sample tables."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidewater.plans import keyed, log, offsets, words
from tests.conftest import rows_of


def test_batch_count_is_sum_of_per_batch_counts(spark, sf):
    per = words.word_count_per_batch(spark, sf).groupBy("word").agg(F.sum("n").alias("n"))
    assert rows_of(per) == rows_of(words.word_count_batch(spark, sf))


def test_running_total_is_last_snapshot(spark, data_root):
    folder = f"{data_root}/sf0.001"
    snaps = words.word_count_running_snapshots(spark, folder)
    last = snaps.agg(F.max("batch_start")).first()[0]
    final = snaps.filter(F.col("batch_start") == F.lit(last)).select("word", "n")
    assert rows_of(final) == rows_of(words.word_count_running(spark, folder))


def test_sum_count_parts_merge_to_whole(spark, sf):
    from tidewater.operators.keyed import merge_sum_counts, sum_count_by_key
    from tidewater.plans.tables import KEYED_PAIRS, table

    pairs = table(spark, sf, KEYED_PAIRS)
    parts = [sum_count_by_key(pairs.filter(F.col("split_id") % 3 == i)) for i in range(3)]
    assert rows_of(merge_sum_counts(*parts)) == rows_of(keyed.sum_count_by_key(spark, sf))


def test_ranges_cover_batches(spark, sf):
    whole = {(r.topic, r.partition): (r.from_offset, r.until_offset, r.n)
             for r in log.offset_ranges(spark, sf).collect()}
    per = log.batch_offset_ranges(spark, sf).groupBy("topic", "partition").agg(
        F.min("from_offset"), F.max("until_offset"), F.sum("n"))
    assert {(r[0], r[1]): tuple(r[2:]) for r in per.collect()} == whole


def test_catchup_batches_cover_the_resume_read(spark, sf):
    read = offsets.stream_resume(spark, sf).groupBy("partition").count()
    planned = offsets.catchup_batches(spark, sf).groupBy("partition").agg(F.sum("n"))
    assert rows_of(read) == rows_of(planned)
    assert offsets.catchup_batches(spark, sf).filter(F.col("n") > 1000).count() == 0


SNAPSHOT_CHECKSUM_SQL = r"""
WITH l AS (SELECT (epoch_us(received_at) // 2000000) * 2000000 AS b, value FROM socket_lines),
     s AS (SELECT b, CASE WHEN value = '' THEN ['']
                          WHEN regexp_replace(value, '[ \t\n\x0B\f\r]+$', '') = '' THEN []
                          ELSE regexp_split_to_array(regexp_replace(value, '[ \t\n\x0B\f\r]+$', ''),
                                                     '[ \t\n\x0B\f\r]+') END AS toks FROM l),
     t AS (SELECT b, unnest(toks) AS word FROM s),
     c AS (SELECT b, word, count(*) AS n FROM t GROUP BY ALL),
     r AS (SELECT word, b, sum(n) OVER (PARTITION BY word ORDER BY b) AS total,
                  lead(b) OVER (PARTITION BY word ORDER BY b) AS nxt FROM c),
     nb AS (SELECT DISTINCT b FROM l),
     out AS (SELECT nb.b AS b, r.word, r.total AS n FROM r
             JOIN nb ON nb.b >= r.b AND (r.nxt IS NULL OR nb.b < r.nxt))
SELECT count(*), CAST(sum(n) AS BIGINT), CAST(sum(((b // 2000000) % 1000003) * n) AS BIGINT),
       CAST(sum(length(word) * n) AS BIGINT)
FROM out
"""


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_running_snapshots_checksum(spark, data_root, folder_name):
    from tests.conftest import duck

    folder = f"{data_root}/{folder_name}"
    snaps = words.word_count_running_snapshots(spark, folder)
    b = F.expr("unix_micros(batch_start) div 2000000")
    got = snaps.agg(F.count(F.lit(1)), F.sum("n"), F.sum(F.pmod(b, F.lit(1000003)) * F.col("n")),
                    F.sum(F.length("word") * F.col("n"))).first()
    expected = duck(folder).execute(SNAPSHOT_CHECKSUM_SQL).fetchall()[0]
    assert tuple(got) == tuple(expected)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(alphabet="ab \t\r\x0b\xa0", max_size=8), min_size=1, max_size=12),
       st.integers(min_value=1, max_value=4))
def test_word_count_is_sum_over_any_batching(spark, texts, parts):
    import collections

    from tests import brute
    from tidewater.functions.split import split_whitespace
    from tidewater.operators.words import word_count

    rows = [(i % parts, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "batch int, value string")
    whole = {r.word: r.n for r in word_count(df, "value", split_whitespace).collect()}
    summed = collections.Counter()
    for b in range(parts):
        part = word_count(df.filter(F.col("batch") == b), "value", split_whitespace)
        summed.update({r.word: r.n for r in part.collect()})
    expected = collections.Counter(w for t in texts for w in brute.ws_tokens(t))
    assert whole == dict(summed) == dict(expected)
