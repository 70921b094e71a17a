"""Queries over tab-separated text lines ``tsv_lines(value)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import lines
from tidewater.plans.tables import TSV_LINES, table


def group_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """Per composite key of fields 1 and 2: every field-3 value, sorted, and their number."""
    return lines.group_tsv(table(spark, folder, TSV_LINES))


def project_composite_key(spark: SparkSession, folder: str) -> DataFrame:
    """One ``(key, value)`` row per line with at least three fields."""
    return lines.composite_key(table(spark, folder, TSV_LINES))


def tsv_malformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines left out of the grouping because fewer than three fields remain, kept aside."""
    return lines.malformed_lines(table(spark, folder, TSV_LINES))


def group_tsv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The grouping rendered as text lines ``key:List(v1, v2, ...)``."""
    return lines.list_lines(lines.group_tsv(table(spark, folder, TSV_LINES)))


def station_hour_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sum and number of the amounts of each station and hour of day."""
    return lines.station_totals(table(spark, folder, TSV_LINES))


def unreadable_station_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines that the hourly totals leave out, to be mended and read again."""
    return lines.unreadable_amounts(table(spark, folder, TSV_LINES))


TSV_FIELDS = r"""
WITH f AS (SELECT CASE WHEN value = '' THEN ['']
                       WHEN regexp_replace(value, '\t+$', '') = '' THEN []
                       ELSE string_split(regexp_replace(value, '\t+$', ''), chr(9)) END AS fs
           FROM tsv_lines)
"""

PROJECT_COMPOSITE_KEY_SQL = TSV_FIELDS + """
SELECT fs[1] || '_' || fs[2] AS "key", fs[3] AS value FROM f WHERE len(fs) >= 3
"""

GROUP_TSV_SQL = TSV_FIELDS + """
SELECT fs[1] || '_' || fs[2] AS "key", list(fs[3] ORDER BY fs[3]) AS vals, count(*) AS n
FROM f WHERE len(fs) >= 3 GROUP BY 1
"""

TSV_MALFORMED_LINES_SQL = TSV_FIELDS.replace("SELECT CASE", "SELECT value, CASE") + """
SELECT value FROM f WHERE len(fs) < 3
"""

GROUP_TSV_LINES_SQL = TSV_FIELDS + """
SELECT fs[1] || '_' || fs[2] || ':List(' || array_to_string(list(fs[3] ORDER BY fs[3]), ', ')
       || ')' AS value
FROM f WHERE len(fs) >= 3 GROUP BY fs[1] || '_' || fs[2]
"""
