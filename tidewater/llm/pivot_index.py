"""Near-copies among vectors, found through inverted lists of their nearest reference points.

Reference points are seeded random directions. A vector is described by its nearest
ones in order and stands in the list of each. Vectors that share at least two reference
points are compared in double precision, in the list of the first point they share, so
that each pair is compared once. Long lists are cut into blocks that meet pairwise.
Of equal vectors only one is listed and counts for all of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.shared import linked_groups, saved

#: Reference points that describe a vector, and how many a similar one must share.
NEAREST = 8
SHARED = 2
#: Vectors of one list that a task holds on each side of a comparison.
BLOCK_ROWS = 2048


def reference_points(count: int, dimensions: int) -> np.ndarray:
    """Seeded random directions, the same in every task."""
    points = np.random.default_rng([count, dimensions]).normal(size=(count, dimensions))
    return (points / np.linalg.norm(points, axis=1, keepdims=True)).astype(np.float32)


def _describe(batches: Iterator[pa.RecordBatch], count: int) -> Iterator[pa.RecordBatch]:
    points: dict[int, np.ndarray] = {}
    for batch in batches:
        for lo in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(lo, BLOCK_ROWS)
            vectors = [np.array([math.nan if v is None else v for v in x], np.float64)
                       for x in part.column("vector").to_pylist()]
            near = []
            for x in vectors:
                if len(x) not in points:
                    points[len(x)] = reference_points(count, len(x))
            lengths = np.array([len(x) for x in vectors])
            near = np.zeros((len(vectors), min(NEAREST, count)), dtype=np.int32)
            for n in np.unique(lengths):
                own = np.flatnonzero(lengths == n)
                table = np.stack([vectors[i] for i in own])
                table = table / np.abs(table).max(axis=1, keepdims=True)
                near[own] = np.argsort(-(table.astype(np.float32) @ points[n].T), axis=1, kind="stable")[:, :near.shape[1]]
            yield pa.record_batch([part.column("row"), pa.array([x.tobytes() for x in vectors], pa.binary()),
                                   pa.array(near.tolist(), pa.list_(pa.int32()))], ["row", "values", "near"])


def _compare(table: pa.Table, least: float) -> pa.Table:
    """Links of one pair of blocks: for each linked row its number of links and a row of its local group."""
    rows, side = table["row"].to_numpy(), table["side"].to_numpy()
    copies = table["copies"].to_numpy()
    point = table["point"][0].as_py()
    vectors = [np.frombuffer(x.as_py(), np.float64) for x in table["values"]]
    near = np.array(table["near"].to_pylist(), dtype=np.int32)
    unit = np.stack(vectors)
    unit = unit / np.abs(unit).max(axis=1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    left = np.flatnonzero(side == 0)
    right = np.flatnonzero(side == 1) if side.any() else left
    found = []
    for lo in range(0, len(left), 512):
        own = left[lo:lo + 512]
        shared = np.zeros((len(own), len(right)), dtype=np.int8)
        earlier = np.zeros(shared.shape, dtype=bool)
        for i in range(near.shape[1]):
            mine = near[own, i][:, None]
            for j in range(near.shape[1]):
                same = mine == near[right, j][None, :]
                shared += same
                earlier |= same & (mine < point)
        a, b = np.nonzero((shared >= SHARED) & ~earlier)
        a, b = own[a], right[b]
        if right is left:
            a, b = a[a < b], b[a < b]
        for at in range(0, len(a), 1 << 17):
            x, y = a[at:at + (1 << 17)], b[at:at + (1 << 17)]
            close = np.einsum("ij,ij->i", unit[x], unit[y]) >= least
            found.append(np.stack([x[close], y[close]]))
    pairs = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
    links = np.zeros(len(rows), np.int64)
    np.add.at(links, pairs[0], copies[pairs[1]])
    np.add.at(links, pairs[1], copies[pairs[0]])
    label = np.arange(len(rows))
    while pairs.shape[1]:
        before = label.copy()
        low = np.minimum(label[pairs[0]], label[pairs[1]])
        np.minimum.at(label, pairs[0], low)
        np.minimum.at(label, pairs[1], low)
        label = label[label]
        if (label == before).all():
            break
    linked = np.flatnonzero(links)
    return pa.table({"a": rows[linked], "b": rows[label[linked]], "n": links[linked]})


def near_copies(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """Links between ``vectors`` (vec_id, embedding) of cosine ``least`` or more, and their groups.

    Returns for every row vec_id, n_links (other rows linked directly), component_id
    (smallest vec_id reachable by links) and kept (vec_id equals component_id). A vector
    that is null, empty or zero, or holds a null or non-finite component, links with
    nothing, and neither do vectors of different lengths. Repeated rows link with one
    another. Pairs below ``least`` never link; a pair above it is missed if the two share
    fewer than two reference points, which is rare. Other columns are ignored.
    """
    given = vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                           F.col("embedding").cast("array<double>").alias("vector"))
    given = saved(given.withColumn("row", F.monotonically_increasing_id()), "vectors")
    usable = given.where("vector is not null and size(vector) > 0 and exists(vector, x -> x <> 0) and "
                         "forall(vector, x -> x is not null and not isnan(x) and abs(x) <= 1.7976931348623157e308)")
    points = max(32, round(4 * math.sqrt(given.count())))
    described = saved(usable.mapInArrow(lambda b: _describe(b, points), "row long, values binary, near array<int>"),
                      "described")
    alike = described.select("row", F.sha2("values", 256).alias("values"))
    kinds = saved(alike.groupBy("values").agg(F.min("row").alias("first"), F.count("*").alias("copies")), "vector-kinds")
    listed = described.join(kinds.select(F.col("first").alias("row"), "copies"), "row").withColumn("point", F.explode("near")).withColumn("length", F.octet_length("values"))
    blocks = listed.groupBy("length", "point").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    placed = (listed.join(blocks, ["length", "point"]).withColumn("mine", F.pmod(F.xxhash64("row"), F.col("blocks")))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
              .withColumn("low", F.least("mine", "other")).withColumn("high", F.greatest("mine", "other"))
              .withColumn("side", F.when(F.col("mine") > F.col("other"), 1).otherwise(0)))
    links = saved(placed.select("row", "values", "near", "copies", "point", "length", "low", "high", "side")
                  .groupBy("length", "point", "low", "high")
                  .applyInArrow(lambda t: _compare(t, least), "a long, b long, n long"), "near-links")
    groups = linked_groups(links.select("a", "b")).withColumnRenamed("id", "first")
    counts = links.groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("others"))
    of_kind = kinds.join(counts, "first", "left").join(groups, "first", "left").select(
        "values", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", F.when(F.col("copies") > 1, F.col("first"))).alias("component"))
    grouped = saved(given.select("row", "vec_id").join(alike.join(of_kind, "values").drop("values"), "row", "left"),
                    "near-groups")
    heads = grouped.where("component is not null").groupBy("component").agg(F.min("vec_id").alias("head"))
    component = F.coalesce("head", "vec_id")
    return grouped.join(heads, "component", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))
