"""Text line sources: files, line sockets and line tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files under ``path`` (column ``value``)."""
    return spark.read.text(path)


def stream_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP endpoint (not replayable: for demos, not for recovery)."""
    return (spark.readStream.format("socket").option("host", host).option("port", port)
            .option("includeTimestamp", "true").load()
            .withColumnRenamed("timestamp", "received_at"))


def stream_lines_files(spark: SparkSession, path: str, schema: str,
                       max_files_per_trigger: int | None = 1) -> DataFrame:
    """A replayable line stream from Parquet files (one file per arrival batch)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
