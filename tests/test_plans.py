"""Shapes of physical plans that the queries rely on to scale."""

from __future__ import annotations

from tidewater.plans import keyed, offsets, words
from tidewater.plans.tables import MESSAGE_LOG, table
from tidewater.sources.log import distinct_records


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedup_is_a_partial_hash_aggregate(spark, sf):
    p = plan(distinct_records(table(spark, sf, MESSAGE_LOG).select("topic", "partition", "offset", "value")))
    assert "SortAggregate" not in p and "Sort [" not in p
    assert p.count("HashAggregate") == 2


def test_scan_reads_only_needed_columns_and_pushes_the_topic(spark, sf):
    p = plan(words.word_count_per_batch(spark, sf))
    scan = next(line for line in p.splitlines() if "FileScan parquet" in line)
    assert "key" not in scan.split("]")[0] and "timestampType" not in scan.split("]")[0]
    assert "EqualTo(topic,words)" in p


def test_keyed_sums_aggregate_before_the_shuffle(spark, sf):
    p = plan(keyed.sum_by_key(spark, sf))
    assert "partial_try_sum" in p and "partial_count" in p


def test_top_k_limits_before_the_shuffle(spark, sf):
    p = plan(words.top_words_per_batch(spark, sf))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_positions_are_broadcast_to_the_log(spark, sf):
    p = plan(offsets.stream_resume(spark, sf))
    assert "BroadcastHashJoin" in p


def test_bucketed_registry_is_not_reshuffled(spark, sf):
    from tidewater.operators import orders
    from tidewater.plans.orders import order_winners
    from tidewater.plans.tables import ORDER_REGISTRY
    from tidewater.sinks.tables import save_bucketed

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    save_bucketed(table(spark, sf, ORDER_REGISTRY).select("orderid", "name"), "registry_b",
                  "orderid", parts)
    aqe = spark.conf.get("spark.sql.adaptive.enabled")
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        merged = orders.upsert(spark.table("registry_b"), order_winners(spark, sf))
        p = plan(merged)
        scan = [line for line in p.splitlines() if "registry_b" in line and "FileScan" in line]
        assert scan and "Bucketed: true" in scan[0]
        # Between the merge join and the registry scan there is only a sort: no exchange.
        registry_side = p.split("SortMergeJoin")[1].split("registry_b")[0]
        assert "Exchange" not in registry_side
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", aqe)
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
