"""Each query against a DuckDB statement of its result, on the sample and the odd tables."""

from __future__ import annotations

import pytest

from tidewater.plans import keyed, lines, log, offsets, words
from tests.conftest import assert_same, duck_rows, rows_of

CASES = [
    ("sum_by_key", keyed.sum_by_key, keyed.SUM_BY_KEY_SQL),
    ("two_level_aggregate", keyed.two_level_aggregate, keyed.TWO_LEVEL_AGGREGATE_SQL),
    ("sum_count_by_key", keyed.sum_count_by_key, keyed.SUM_COUNT_BY_KEY_SQL),
    ("truncated_mean_by_key", keyed.truncated_mean_by_key, keyed.TRUNCATED_MEAN_BY_KEY_SQL),
    ("mean_by_key", keyed.mean_by_key, keyed.MEAN_BY_KEY_SQL),
    ("collect_by_key", keyed.collect_by_key, keyed.COLLECT_BY_KEY_SQL),
    ("project_scale", keyed.project_scale, keyed.PROJECT_SCALE_SQL),
    ("scan_collection", keyed.scan_collection, keyed.SCAN_COLLECTION_SQL),
    ("group_tsv", lines.group_tsv, lines.GROUP_TSV_SQL),
    ("project_composite_key", lines.project_composite_key, lines.PROJECT_COMPOSITE_KEY_SQL),
    ("partition_profile", log.partition_profile, log.PARTITION_PROFILE_SQL),
    ("topic_throughput", log.topic_throughput, log.TOPIC_THROUGHPUT_SQL),
    ("offset_gaps", log.offset_gaps, log.OFFSET_GAPS_SQL),
    ("duplicate_deliveries", log.duplicate_deliveries, log.DUPLICATE_DELIVERIES_SQL),
    ("late_arrivals", log.late_arrivals, log.LATE_ARRIVALS_SQL),
    ("approx_distinct_keys_per_partition", log.approx_distinct_keys_per_partition,
     log.APPROX_DISTINCT_KEYS_PER_PARTITION_SQL),
    ("offset_ranges", log.offset_ranges, log.OFFSET_RANGES_SQL),
    ("batch_offset_ranges", log.batch_offset_ranges, log.BATCH_OFFSET_RANGES_SQL),
    ("land_topic_raw", log.land_topic_raw, log.LAND_TOPIC_RAW_SQL),
    ("offset_load", offsets.offset_load, offsets.OFFSET_LOAD_SQL),
    ("offset_clamp", offsets.offset_clamp, offsets.OFFSET_CLAMP_SQL),
    ("resume_positions", offsets.resume_positions, offsets.RESUME_POSITIONS_SQL),
    ("stream_from_offsets", offsets.stream_from_offsets, offsets.STREAM_FROM_OFFSETS_SQL),
    ("stream_resume", offsets.stream_resume, offsets.STREAM_RESUME_SQL),
    ("offset_commit", offsets.offset_commit, offsets.OFFSET_COMMIT_SQL),
    ("consumer_lag", offsets.consumer_lag, offsets.CONSUMER_LAG_SQL),
    ("catchup_batches", offsets.catchup_batches, offsets.CATCHUP_BATCHES_SQL),
    ("resumable_count", offsets.resumable_count, offsets.RESUMABLE_COUNT_SQL),
    ("word_count_running", words.word_count_running, words.WORD_COUNT_RUNNING_SQL),
    ("tsv_malformed_lines", lines.tsv_malformed_lines, lines.TSV_MALFORMED_LINES_SQL),
    ("group_tsv_lines", lines.group_tsv_lines, lines.GROUP_TSV_LINES_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, data_root, folder_name, name, query, sql):
    folder = f"{data_root}/{folder_name}"
    assert_same(rows_of(query(spark, folder)), duck_rows(folder, sql))
