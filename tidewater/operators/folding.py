"""Folding a key's values batch by batch with a caller's function.

For a fold that is no sum, count or maximum, order matters: each batch of a key meets the
state that the one before left. Rows are dealt by key and sorted by batch, and the fold
reads them as they come, so even a very busy key needs no memory for all of its rows.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tidewater.functions.time import interval_start

#: Takes a batch's values of a key, in chunks without nulls, and the key's state (None at first);
#: returns the new state, or None to remove the key.
Fold = Callable[[Iterator[pd.Series], Any], Any]


#: The time of a state from before all batches.
_BEFORE = -(1 << 63)


def sum_fold(values: Iterator[pd.Series], old: int | None) -> int:
    """The running total, in whole numbers of any size."""
    return sum(sum(chunk.tolist()) for chunk in values) + (old or 0)


def credit_fold(values: Iterator[pd.Series], old: int | None) -> int | None:
    """The running total as long as it isn't negative; a key that falls below zero is removed."""
    total = sum_fold(values, old)
    return None if total < 0 else total


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Stretches of rows of one key and time, in order; a long stretch comes in several parts."""
    for rows in batches:
        key, time = rows.column("k"), rows.column("b").to_numpy(zero_copy_only=False)
        if not rows.num_rows:
            continue
        names = key.dictionary_encode()  # a null key has no number
        number = names.indices.fill_null(-1).to_numpy()
        cuts = np.flatnonzero((number[1:] != number[:-1]) | (time[1:] != time[:-1])) + 1
        for lo, hi in zip([0, *cuts.tolist()], [*cuts.tolist(), rows.num_rows]):
            yield (key[lo].as_py(), int(time[lo])), rows.slice(lo, hi - lo)


def fold_batches(df: DataFrame, key: str, value: str, ts: str, fold: Fold, length: str = "2 seconds",
                 state: DataFrame | None = None, state_type: str = "bigint") -> DataFrame:
    """``(key, state)`` after folding the batches of ``length`` of ``ts`` in order.

    A row per key that has a state after its last batch. Null values are left out; a batch
    in which a key has no others doesn't touch it. Keys compare exactly, and null is a key.
    ``state`` is the result over earlier batches, from which the fold goes on: stopping
    between two batches and starting again gives the same states. A state that doesn't
    fit ``state_type`` raises an error.
    """
    start = F.unix_micros(interval_start(ts, length))
    rows = df.where(F.col(value).isNotNull() & F.col(ts).isNotNull()).select(
        F.col(key).alias("k"), start.alias("b"), F.col(value).alias("v"), F.lit(None).cast(state_type).alias("s"))
    if state is not None:
        rows = state.select(F.col(key).alias("k"), F.lit(_BEFORE).alias("b"),
                            F.lit(None).cast(df.schema[value].dataType).alias("v"), F.col("state").alias("s")).unionByName(rows)
    schema = StructType().add(key, rows.schema["k"].dataType).add("state", rows.schema["s"].dataType)
    types = [to_arrow_type(x.dataType) for x in schema]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def states() -> Iterator[tuple]:
            for name, own in itertools.groupby(_runs(batches), lambda x: x[0][0]):
                current = None
                for at, parts in itertools.groupby(own, lambda x: x[0][1]):
                    if at == _BEFORE:
                        current = next(parts)[1].column("s")[0].as_py()
                    else:
                        current = fold((x.column("v").to_pandas() for _, x in parts), current)
                if current is not None:
                    yield name, current

        for found in itertools.batched(states(), 10_000):
            yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*found), types)], schema.names)

    return rows.repartition("k").sortWithinPartitions("k", "b").mapInArrow(run, schema)
