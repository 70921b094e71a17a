"""The partitioned message log.

A log frame has the columns a Kafka source delivers: ``key`` and ``value`` as
bytes, ``topic``, ``partition``, ``offset``, ``timestamp`` and
``timestampType``. A record is identified by ``(topic, partition, offset)``;
redelivered copies of a record are identical rows, while equal payloads at
different offsets are distinct records.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.decode import utf8_text

RECORD_ID = ["topic", "partition", "offset"]
LOG_COLUMNS = ["topic", "partition", "offset", "key", "value", "timestamp", "timestampType"]
LOG_SCHEMA = ("key binary, value binary, topic string, partition int, offset bigint, "
              "timestamp timestamp, timestampType int")


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """A log frame stored as Parquet (for example, a landed raw table)."""
    return spark.read.parquet(path)


def stream_log_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                     glob: str | None = None) -> DataFrame:
    """A streaming log frame from a folder of Parquet files, replayable from a checkpoint."""
    reader = spark.readStream.schema(LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(path)


def kafka_options(bootstrap_servers: str, topics: list[str] | None = None,
                  assign_json: str | None = None, starting_offsets: str = "earliest",
                  group_id_prefix: str | None = None, min_partitions: int | None = None,
                  max_offsets_per_trigger: int | None = None, fail_on_data_loss: bool = True
                  ) -> dict[str, str]:
    """Options for Spark's Kafka source.

    ``topics`` subscribes to every partition; ``assign_json`` reads only the
    listed partitions. ``starting_offsets`` is ``earliest``, ``latest`` or a
    JSON map from :func:`starting_offsets_json`; Spark honours it only when the
    query has no checkpoint yet.
    """
    if (topics is None) == (assign_json is None):
        raise ValueError("give exactly one of topics or assign_json")
    opts = {"kafka.bootstrap.servers": bootstrap_servers,
            "startingOffsets": starting_offsets,
            "failOnDataLoss": str(fail_on_data_loss).lower()}
    if topics is not None:
        opts["subscribe"] = ",".join(topics)
    else:
        opts["assign"] = assign_json
    if group_id_prefix:
        opts["groupIdPrefix"] = group_id_prefix
    if min_partitions:
        opts["minPartitions"] = str(min_partitions)
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def consumer_group_options(bootstrap_servers: str, topic: str, group: str,
                           consumer_threads: int = 3) -> dict[str, str]:
    """Options to read ``topic`` as a named consumer group that starts at the log's end.

    The group's position lives in the query checkpoint; ``consumer_threads``
    becomes the minimum number of Spark partitions reading the topic.
    """
    return kafka_options(bootstrap_servers, topics=[topic], starting_offsets="latest",
                         group_id_prefix=group, min_partitions=consumer_threads)


def stream_kafka(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """A streaming log frame from Kafka (needs the Kafka connector on the classpath)."""
    return spark.readStream.format("kafka").options(**options).load().select(*LOG_COLUMNS)


def reader_options(bootstrap_servers: str, starting_offsets: str, **more) -> dict[str, str]:
    """Options to read exactly the partitions that ``starting_offsets`` names, from the positions it gives.

    ``more`` goes to :func:`kafka_options`.
    """
    assigned = {topic: sorted(map(int, parts)) for topic, parts in json.loads(starting_offsets).items()}
    return kafka_options(bootstrap_servers, assign_json=json.dumps(assigned), starting_offsets=starting_offsets, **more)


def group_start(starts: DataFrame, group: str) -> str:
    """The start positions of ``group`` in ``starts`` (group_id, starting_offsets); ValueError if it has none."""
    found = starts.where(F.col("group_id") == group).select("starting_offsets").first()
    if found is None:
        raise ValueError(f"group {group!r} has no stored position on a topic of the log")
    return found[0]


def open_group_reader(spark: SparkSession, bootstrap_servers: str, starts: DataFrame, group: str, **more) -> DataFrame:
    """A streaming log frame that goes on where ``group`` stopped (needs the Kafka connector)."""
    return stream_kafka(spark, reader_options(bootstrap_servers, group_start(starts, group), **more))


def read_from_positions(log: DataFrame, starting_offsets: str) -> DataFrame:
    """The same for a log frame of files, streaming or not: the named partitions from their positions.

    The end of a growing log (-1) is unknown here and raises ValueError.
    """
    rows = [(topic, int(part), start) for topic, parts in json.loads(starting_offsets).items() for part, start in parts.items()]
    if any(start == -1 for *_, start in rows):
        raise ValueError("a log of files can't be read from its end")
    starts = log.sparkSession.createDataFrame(rows, "topic string, partition int, start_offset bigint")
    return (log.join(F.broadcast(starts), ["topic", "partition"]).where(F.col("offset") >= F.col("start_offset"))
            .select(*log.columns))


def starting_offsets_json(positions: DataFrame, earliest: int = -2) -> str:
    """Render ``(topic, partition, start_offset)`` rows as a Kafka ``startingOffsets`` map.

    A null start means "earliest" (``-2``). The positions table has one row per
    partition, so collecting it is bounded by the partition count.
    """
    out: dict[str, dict[str, int]] = {}
    for r in positions.select("topic", "partition", "start_offset").collect():
        start = earliest if r["start_offset"] is None else int(r["start_offset"])
        out.setdefault(r["topic"], {})[str(r["partition"])] = start
    return json.dumps(out, sort_keys=True)


def topic_records(log: DataFrame, topic: str) -> DataFrame:
    """Rows of one topic (a pushed-down equality filter on a Parquet scan)."""
    return log.filter(F.col("topic") == F.lit(topic))


def distinct_records(log: DataFrame) -> DataFrame:
    """One row per record identity; redelivered copies are dropped.

    A redelivered copy repeats its record exactly, so the whole projected row
    is the grouping key of a hash aggregate (no sort). Its map-side partial
    step collapses copies inside each input split before the shuffle, so even
    a record delivered millions of times reaches one reducer at most once per
    split. Project the columns a query needs before calling this, so only
    those are shuffled.
    """
    return log.distinct()


def decode_records(records: DataFrame) -> DataFrame:
    """``key_text`` and ``value_text``: the bytes read as repaired UTF-8."""
    return records.select("topic", "partition", "offset",
                          utf8_text("key").alias("key_text"),
                          utf8_text("value").alias("value_text"))
