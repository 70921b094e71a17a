"""Reading chosen columns of a SQL table through Spark's JDBC source."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class JdbcTarget:
    """Where a SQL database lives; credentials come from the caller, never from code."""

    url: str
    properties: dict = field(default_factory=dict)

    @property
    def mysql(self) -> bool:
        return self.url.startswith(("jdbc:mysql:", "jdbc:mariadb:"))

    @property
    def options(self) -> dict:
        """The properties with which every connection opens; MySQL is told to read quoted names as others do."""
        own = {"sessionVariables": "sql_mode='ANSI_QUOTES,STRICT_ALL_TABLES'"} if self.mysql else {}
        return own | self.properties


def read_table(spark: SparkSession, target: JdbcTarget, table: str,
               columns: list[str] | None = None, partition_column: str | None = None,
               lower: int | None = None, upper: int | None = None,
               partitions: int | None = None) -> DataFrame:
    """Rows of ``table``; selected columns are pruned in the generated SELECT.

    With ``partition_column`` (numeric, date or timestamp) and its bounds the
    table is read by ``partitions`` tasks in parallel, each over one stride of
    the column; rows outside the bounds still land in the first or last stride.
    """
    props = target.options
    if partition_column is not None:
        df = spark.read.jdbc(target.url, table, column=partition_column, lowerBound=lower,
                             upperBound=upper, numPartitions=partitions or 1, properties=props)
    else:
        df = spark.read.jdbc(target.url, table, properties=props)
    return df.select(*columns) if columns else df
