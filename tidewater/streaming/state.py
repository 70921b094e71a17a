"""Custom per-key state in a stream: the general form of a running fold.

Both jobs keep a state per key in the query's state store, which a restart from the
checkpoint restores, and fold values into it with a caller's function. The function gets a
key's values as an iterator of chunks without nulls and the previous state (``None`` for a new
key), and returns the new state, or ``None`` to remove the key.

* ``keyed_fold`` calls it once per key and micro-batch, so results follow the cut of the stream.
* ``interval_fold`` calls it once per key and interval of a time column, however the stream is cut.

For algebraic folds (sums, counts, maxima) use a plain streaming ``groupBy().agg()`` instead:
it combines partially before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from tidewater.functions.time import interval_start
from tidewater.operators.folding import Fold, sum_fold

running_sum_fold = sum_fold


def keyed_fold(df: DataFrame, key: str, value: str, fold: Fold, state_type: str = "bigint",
               out: str = "state") -> DataFrame:
    """``(key, out)`` after folding each micro-batch's values of a key into its state.

    Only keys with values in a batch are emitted (update mode), and none that it removes.
    """
    key_type = dict(df.dtypes)[key]
    out_schema = f"{key} {key_type}, {out} {state_type}"
    state_schema = f"s {state_type}"

    def step(keys, chunks, state):
        current = fold((pdf[value] for pdf in chunks), state.get[0] if state.exists else None)
        if current is None:
            if state.exists:
                state.remove()
            return
        state.update((current,))
        yield pd.DataFrame({key: [keys[0]], out: [current]})

    return df.select(key, value).where(F.col(value).isNotNull()).groupBy(key).applyInPandasWithState(
        step, out_schema, state_schema, "update", GroupStateTimeout.NoTimeout)


def interval_fold(df: DataFrame, key: str, value: str, ts: str, fold: Fold, length: str = "2 seconds",
                  state_type: str = "bigint") -> DataFrame:
    """``(key, state)`` after folding the values of each interval of ``ts`` into a key's state, in order.

    For a time at which rows arrive, so that a key's intervals never go back. As the next
    micro-batch may bring more rows of a key's last interval, its values wait in the state
    and are folded in again whole. Every key with new values is emitted (update mode), with a
    null state if it has none: the last row of each key is the result so far. A key's new
    values of one micro-batch must fit into a task's memory, so bound what a trigger reads.
    """
    types = dict(df.dtypes)
    state_schema = f"folded {state_type}, since bigint, waiting array<{types[value]}>"

    def step(keys: tuple, chunks: Iterator[pd.DataFrame], state):
        folded, since, waiting = state.get if state.exists else (None, None, [])
        rows = pd.concat(list(chunks))
        values = {since: [pd.Series(list(waiting), dtype=rows["v"].dtype)]} if since is not None else {}
        for at, own in rows.groupby("b")["v"]:
            values.setdefault(int(at), []).append(own)
        *done, last = sorted(values)
        if since is not None and min(values) < since:
            raise ValueError(f"values of {keys[0]!r} arrived for an interval before its last one")
        for at in done:
            folded = fold(iter(values[at]), folded)
        state.update((folded, last, [x for part in values[last] for x in part.tolist()]))
        yield pd.DataFrame({key: [keys[0]], "state": pd.Series([fold(iter(values[last]), folded)], dtype=object)})

    rows = df.where(F.col(value).isNotNull()).select(
        F.col(key).alias("k"), F.unix_micros(interval_start(ts, length)).alias("b"), F.col(value).alias("v"))
    return rows.groupBy("k").applyInPandasWithState(
        step, f"`{key}` {types[key]}, state {state_type}", state_schema, "update", GroupStateTimeout.NoTimeout)
