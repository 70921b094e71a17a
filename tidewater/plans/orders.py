"""Queries over the ``orders`` and ``ledger`` topics: parsing, quarantine and ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import histories
from tidewater.operators import offsets as off
from tidewater.operators import orders
from tidewater.plans.tables import (CONSUMER_OFFSETS, MESSAGE_LOG, ORDER_REGISTRY,
                                    RETENTION_MARKS, table)
from tidewater.sources.log import distinct_records, topic_records

ORDERS_TOPIC = "orders"
LEDGER_TOPIC = "ledger"
UPSERT_GROUP = "order-upsert"
LEDGER_GROUP = "ledger-tx"


def _orders(spark, folder) -> DataFrame:
    log = table(spark, folder, MESSAGE_LOG)
    return distinct_records(topic_records(log, ORDERS_TOPIC).select("topic", "partition", "offset", "value"))


def filter_contains(spark: SparkSession, folder: str) -> DataFrame:
    """Orders messages whose text contains a comma; the rest are dropped silently."""
    return orders.filter_contains(_orders(spark, folder)).select("partition", "offset", "value_text")


def extract_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Orders messages parsed into name and order id; malformed ones are dropped."""
    return orders.parse_orders(_orders(spark, folder)).select("partition", "offset", "name",
                                                              "orderid")


def quarantine_malformed_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders messages that cannot be parsed, with the reason and the original bytes."""
    return orders.quarantine(_orders(spark, folder))


def _unread(spark: SparkSession, folder: str, group: str) -> DataFrame:
    """The orders that ``group`` reads from its clamped positions."""
    log = table(spark, folder, MESSAGE_LOG).select("topic", "partition", "offset", "timestamp", "value")
    return off.stream_resume(log, table(spark, folder, CONSUMER_OFFSETS),
                             table(spark, folder, RETENTION_MARKS), group, ORDERS_TOPIC, clamp=True)


def order_winners(spark: SparkSession, folder: str, group: str = UPSERT_GROUP) -> DataFrame:
    """The latest name per order id among what ``group`` reads from its clamped positions."""
    return orders.latest_per_key(orders.parse_orders(_unread(spark, folder, group)))


def ingest_orders_audited(spark: SparkSession, folder: str, group: str = UPSERT_GROUP) -> DataFrame:
    """What becomes of every record that the ingest of ``group`` reads, counted per partition."""
    return orders.account(_unread(spark, folder, group))


def _records(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    log = topic_records(table(spark, folder, MESSAGE_LOG), topic)
    return distinct_records(log.select("topic", "partition", "offset", "timestamp", "value"))


def order_name_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every name that an order has had, with the time from and until which it held."""
    return histories.versions(orders.parse_orders(_records(spark, folder, ORDERS_TOPIC)))


def order_name_races(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose name depends on the order in which an ingest works through the partitions."""
    return orders.name_races(orders.parse_orders(_records(spark, folder, ORDERS_TOPIC)))


def ledger_double_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger ids booked by more than one record, as producer retries cause."""
    return histories.double_bookings(orders.parse_orders(_records(spark, folder, LEDGER_TOPIC), key="id"))


def ingest_idempotent(spark: SparkSession, folder: str) -> DataFrame:
    """The order registry after upserting the winning name of every order id read."""
    registry = table(spark, folder, ORDER_REGISTRY).select("orderid", "name")
    return orders.upsert(registry, order_winners(spark, folder))


def upsert_change_summary(spark: SparkSession, folder: str) -> DataFrame:
    """How many order ids the idempotent ingest inserts, renames, leaves equal or untouched."""
    registry = table(spark, folder, ORDER_REGISTRY).select("orderid", "name")
    return orders.change_summary(registry, order_winners(spark, folder))


def ingest_transactional(spark: SparkSession, folder: str, group: str = LEDGER_GROUP) -> DataFrame:
    """Every ledger record read since the group's stored offsets, parsed; any malformed
    record fails the whole job."""
    log = table(spark, folder, MESSAGE_LOG).select("topic", "partition", "offset", "value")
    read = off.stream_resume(log, table(spark, folder, CONSUMER_OFFSETS),
                             table(spark, folder, RETENTION_MARKS), group, LEDGER_TOPIC, clamp=False)
    parsed = orders.parse_orders(read, on_malformed="fail", key="id")
    return parsed.select("topic", "partition", "offset", "name", "id")
