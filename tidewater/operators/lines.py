"""Tab-separated lines: composite keys, grouping and rendering as text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.fields import field, tab_fields
from tidewater.operators.keyed import collect_by_key

# Separator of the composite key built from fields 1 and 2.
KEY_JOINER = "_"
# Arrow printed between a key and its value: three equals signs and U+300B.
ARROW = "===》"


def split_tsv(lines: DataFrame, text: str = "value", min_fields: int = 3) -> DataFrame:
    """Adds ``fields`` (trailing empty fields dropped) and ``well_formed``."""
    f = tab_fields(text)
    return lines.withColumn("fields", f).withColumn(
        "well_formed", F.coalesce(F.size("fields") >= min_fields, F.lit(False)))


def composite_key(lines: DataFrame, text: str = "value") -> DataFrame:
    """``(key, value)``: key = field 1 + '_' + field 2, value = field 3; one row per kept line."""
    s = split_tsv(lines, text).filter("well_formed")
    return s.select(F.concat(field(F.col("fields"), 0), F.lit(KEY_JOINER),
                             field(F.col("fields"), 1)).alias("key"),
                    field(F.col("fields"), 2).alias("value"))


def malformed_lines(lines: DataFrame, text: str = "value") -> DataFrame:
    """Lines with fewer than three fields, kept aside."""
    return split_tsv(lines, text).filter(~F.col("well_formed")).select(text)


def group_tsv(lines: DataFrame, text: str = "value") -> DataFrame:
    """``(key, vals, n)``: every value of a composite key, sorted, duplicates kept."""
    return collect_by_key(composite_key(lines, text), "key", "value")


def station_amounts(lines: DataFrame, text: str = "value") -> DataFrame:
    """Adds station, hour and amount from the first three tab-separated fields, all null where a line is unreadable.

    Spaces and carriage returns around a field don't count. A line needs a station, a time
    from 00:00 to 23:59 and an amount of digits with at most two decimals, such as -3.50.
    """
    part = lambda i: F.btrim(F.get(F.split(F.col(text), "\t", -1), i), F.lit(" \r"))
    fine = F.coalesce((part(0) != "") & part(1).rlike(r"\A([01][0-9]|2[0-3]):[0-5][0-9]\z")
                      & part(2).rlike(r"\A-?[0-9]+(\.[0-9]{1,2})?\z"), F.lit(False))
    return lines.select("*", F.when(fine, part(0)).alias("station"), F.when(fine, F.left(part(1), F.lit(2)).cast("int")).alias("hour"),
                        F.when(fine, part(2).cast("decimal(38,2)")).alias("amount"))


def station_totals(lines: DataFrame, text: str = "value") -> DataFrame:
    """``(station, hour, total, n)`` over the readable lines."""
    return (station_amounts(lines, text).where("station is not null").groupBy("station", "hour")
            .agg(F.sum("amount").cast("decimal(38,2)").alias("total"), F.count("*").alias("n")))


def unreadable_amounts(lines: DataFrame, text: str = "value") -> DataFrame:
    """The lines that the totals leave out."""
    return station_amounts(lines, text).where("station is null").select(text)


def list_lines(grouped: DataFrame) -> DataFrame:
    """``key:List(v1, v2, ...)`` text lines."""
    return grouped.select(F.concat(F.col("key"), F.lit(":List("),
                                   F.array_join("vals", ", "), F.lit(")")).alias("value"))


def arrow_lines(df: DataFrame, k: str = "k", v: str = "mean") -> DataFrame:
    """``k===》v`` lines; doubles print as the JVM prints them, a null key as ``null``."""
    return df.select(k, F.concat(F.coalesce(F.col(k), F.lit("null")), F.lit(ARROW),
                                 F.col(v).cast("string")).alias("line"))
