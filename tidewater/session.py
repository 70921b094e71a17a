"""Session helpers: a configured SparkSession and checkpoint locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Default cap on rows for a side that is broadcast after an explicit size check.
BROADCAST_ROW_LIMIT = 2_000_000


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "tidewater", extra: dict | None = None,
                  rocksdb_state: bool = False) -> SparkSession:
    """Create (or reuse) a session with the settings the library relies on.

    UTC session time (interval arithmetic is on epoch-aligned instants), AQE with
    partition coalescing and skew-join splitting, and no web UI. With
    ``rocksdb_state`` streaming state lives in RocksDB on local disk (with
    changelog checkpoints), for key sets larger than executor memory.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if rocksdb_state:
        conf["spark.sql.streaming.stateStore.providerClass"] = (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        conf["spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"] = "true"
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Raises when the setting is missing: a machine-local fallback would not
    survive the loss of an executor or of the driver host.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None)
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; name a shared folder for checkpoints")
    return root.rstrip("/")


def checkpoint_location(spark: SparkSession, name: str) -> str:
    """A checkpoint folder for one streaming query, under the shared root."""
    return f"{checkpoint_root(spark)}/{name}"


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint ``df`` for broadcast only after counting it; otherwise leave it to a shuffle join.

    Meant for control tables (stored positions, retention marks, batch lists)
    whose size follows the number of partitions or intervals, not the data.
    """
    small = df.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if small else df
