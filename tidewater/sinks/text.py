"""Text sinks: line files and a bounded, repeatable preview of each batch."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_lines(df: DataFrame, path: str, column: str = "line", mode: str = "errorifexists") -> None:
    """Write one text line per row of ``column``."""
    df.select(df[column].alias("value")).write.mode(mode).text(path)


def preview(df: DataFrame, order: list, n: int = 10) -> list:
    """The first ``n`` rows in a fixed order (a top-n, not a scan of the batch)."""
    return df.orderBy(*order).limit(n).collect()


def print_preview(df: DataFrame, order: list, n: int = 10, label: str = "") -> None:
    rows = preview(df, order, n)
    print(f"-------- {label} --------")
    for r in rows:
        print(tuple(r))


def with_preview(sink, order: list, n: int = 10):
    """A ``foreachBatch`` function that prints each batch's first ``n`` rows, then calls ``sink``."""
    def run(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        try:
            if not df.isEmpty():
                print_preview(df, order, n, f"batch {batch_id}")
                if sink is not None:
                    sink(df, batch_id)
        finally:
            df.unpersist()
    return run
