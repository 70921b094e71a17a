"""Reading the named tables of a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MESSAGE_LOG = "message_log"
SOCKET_LINES = "socket_lines"
TSV_LINES = "tsv_lines"
KEYED_PAIRS = "keyed_pairs"
KEYED_STREAM = "keyed_stream"
ORDER_REGISTRY = "order_registry"
CONSUMER_OFFSETS = "consumer_offsets"
RETENTION_MARKS = "retention_marks"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``{folder}/{name}.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
