"""Queries whose results need UTF-8 repair or the JVM split rule, against plain Python."""

from __future__ import annotations

import pytest

from tidewater.plans import keyed, log, orders, words
from tests import brute
from tests.conftest import assert_same, plain_rows, rows_of

CASES = [
    ("word_count_per_batch", words.word_count_per_batch, brute.word_count_per_batch),
    ("word_count_consumer_group", words.word_count_consumer_group, brute.word_count_consumer_group),
    ("word_count_batch", words.word_count_batch, brute.word_count_batch),
    ("tokenize_space", words.tokenize_space, brute.tokenize_space),
    ("tokenize_whitespace", words.tokenize_whitespace, brute.tokenize_whitespace),
    ("word_count_running", words.word_count_running, brute.word_count_running),
    ("word_count_windowed", words.word_count_windowed, brute.word_count_windowed),
    ("top_words_per_batch", words.top_words_per_batch,
     lambda f: brute.top_words(brute.word_count_per_batch(f))),
    ("top_words_per_window", words.top_words_per_window,
     lambda f: brute.top_words(brute.word_count_windowed(f))),
    ("extract_fields", orders.extract_fields, brute.extract_fields),
    ("quarantine_malformed_orders", orders.quarantine_malformed_orders, brute.quarantine),
    ("ingest_idempotent", orders.ingest_idempotent, brute.ingest_idempotent),
    ("upsert_change_summary", orders.upsert_change_summary, brute.change_summary),
    ("sink_lines", keyed.sink_lines, brute.sink_lines),
    ("decode_messages", log.decode_messages, brute.decode_messages),
    ("filter_contains", orders.filter_contains, brute.filter_contains),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,expected", CASES, ids=[c[0] for c in CASES])
def test_query_matches_python(spark, data_root, folder_name, name, query, expected):
    folder = f"{data_root}/{folder_name}"
    assert_same(rows_of(query(spark, folder)), plain_rows(expected(folder)))


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_ingest_transactional(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    try:
        expected = plain_rows(brute.ingest_transactional(folder))
    except ValueError:
        with pytest.raises(Exception, match="malformed"):
            orders.ingest_transactional(spark, folder).collect()
        return
    assert_same(rows_of(orders.ingest_transactional(spark, folder)), expected)


def test_running_snapshots(spark, data_root):
    folder = f"{data_root}/sf0.001"
    assert_same(rows_of(words.word_count_running_snapshots(spark, folder)),
                plain_rows(brute.running_snapshots(folder)))


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_distinct_words_within_tolerance(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    exact = brute.distinct_per_window(folder)
    got = {r[0]: r[2] for r in rows_of(words.approx_distinct_words_per_window(spark, folder))}
    assert set(got) == set(exact)
    for w, n in exact.items():
        assert abs(got[w] - n) <= 0.05 * n, (w, got[w], n)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_heavy_words_thresholds(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    counts = dict(brute.word_count_batch(folder))
    total = sum(counts.values())
    got = {r[0]: r[1] for r in rows_of(words.approx_heavy_words(spark, folder))}
    for w, n in counts.items():
        if n >= 0.001 * total:
            assert w in got and abs(got[w] - n) <= 0.01 * n
        if n < 0.0009 * total:
            assert w not in got
