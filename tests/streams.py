"""Replayable test streams: rows written as one Parquet file per arrival batch."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq


def write_batches(folder: str, batches: list[list[dict]], schema: pa.Schema, start: int = 0) -> None:
    """Files ``batch-NNNNN.parquet`` with increasing modification times, in batch order."""
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(batches, start=start):
        path = os.path.join(folder, f"batch-{i:05d}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema=schema), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def split_evenly(rows: list[dict], parts: int) -> list[list[dict]]:
    n = len(rows)
    return [rows[i * n // parts:(i + 1) * n // parts] for i in range(parts)]
