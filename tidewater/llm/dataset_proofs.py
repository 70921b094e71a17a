"""A tree of hashes over all rows of a dataset, with a proof for each row.

The rows of each group form a tree in which every run of eight nodes becomes one hash;
the groups' roots form another tree above them. A row's rank, written in base eight,
is its way through the tree. Within blocks of ``BLOCK`` rows the digits are grouped away one
by one, each time nesting the lower nodes in the higher one, so a block becomes a single
row that holds its part of the tree. Blocks are the leaves of the next pass, until every
tree has a single one. Going down again, each block gets the way above it, unfolds its nodes
and hands each of them its way to the root: the hashes before and after it on every level.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.shared import saved

#: Nodes under one hash, and levels that one block spans.
RUN = 8
LEVELS = 3
BLOCK = RUN**LEVELS

#: Hashes beside a node on one level of its way to the root.
_STEP = "struct<before: string, after: string>"


def digest(text: Column) -> Column:
    """SHA-256 of a text's UTF-8 bytes, in lower-case hexadecimal."""
    return F.sha2(text.cast("binary"), 256)


def row_text(columns: list[Column]) -> Column:
    """All columns as one text that tells them apart: ``-`` for null, else byte count, colon, value."""
    parts = [F.coalesce(F.concat(F.octet_length(x.cast("string")).cast("string"), F.lit(":"), x.cast("string")),
                        F.lit("-")) for x in columns]
    return F.concat(*parts)


def ranked(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """``rows`` with pos, the place from 0 within its ``tree`` in ascending ``order`` (null first), and size, the tree's rows.

    Rows are dealt into sorted ranges of equal size and counted range by range, so a tree
    that holds most rows spreads over many tasks. The order must tell rows apart.
    """
    keys = [F.col(x).asc_nulls_first() for x in (tree, *order)]
    placed = saved(rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
                   .withColumn("at", F.monotonically_increasing_id()), "ranges")
    part = F.shiftright("at", 33)  # the upper bits of these ids number the partition
    counts = placed.groupBy(F.col(tree).alias("of"), part.alias("part")).agg(
        F.min("at").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("of")
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = saved(counts.select("of", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
                                 F.sum("n").over(whole).alias("size")), "range-starts")
    return (placed.withColumn("part", part).join(starts, ["part"]).where(F.col(tree).eqNullSafe(F.col("of")))
            .withColumn("pos", F.col("at") + F.col("shift")).drop("part", "of", "at", "shift"))


def _blocks(nodes: DataFrame) -> DataFrame:
    """Fold ``nodes`` (tree, pos, size, node with field hash) into one row per block, its nodes nested."""
    digits = [(F.shiftright("pos", 3 * i) % RUN).alias(f"digit{i}") for i in range(LEVELS)]
    own = nodes.select("tree", "size", F.shiftright("pos", 3 * LEVELS).alias("block"), *digits, "node")
    own = own.repartition("tree", "block")  # serves all groupings below
    for level in range(LEVELS):
        higher = [f"digit{i}" for i in range(level + 1, LEVELS)]
        own = own.groupBy("tree", "size", "block", *higher).agg(
            F.array_sort(F.collect_list(F.struct(f"digit{level}", "node")))["node"].alias("kids"))
        joined = digest(F.array_join(F.col("kids")["hash"], ""))
        name = F.when(F.col("size") > RUN**level, joined).otherwise(F.col("kids")[0]["hash"])
        own = own.withColumn("node", F.struct(name.alias("hash"), "kids")).drop("kids")
    return own.withColumnRenamed("block", "pos")


def _with_way(blocks: DataFrame, above: DataFrame, key: list[str]) -> DataFrame:
    """``blocks`` with the columns way, top and root of the row of ``above`` that has the same key, null included."""
    low = blocks.select(*key, F.struct(*blocks.columns).alias("low"))
    high = above.select(*key, F.struct("way", "top", "root").alias("high"))
    both = low.unionByName(high, allowMissingColumns=True).groupBy(*key).agg(
        F.first("low", ignorenulls=True).alias("low"), F.first("high", ignorenulls=True).alias("high"))
    return both.select("low.*", "high.*")


def _unfolder(hashed: Column) -> Callable[[Column], Column]:
    """A function from a node with its way to the nodes below it with theirs, one step longer where they were ``hashed``."""
    def below(x: Column) -> Column:
        kids = x["node"]["kids"]

        def one(kid: Column, i: Column) -> Column:
            step = F.struct(F.array_join(F.slice(kids["hash"], F.lit(1), i), "").alias("before"),
                            F.array_join(F.slice(kids["hash"], i + 2, F.lit(RUN)), "").alias("after"))
            way = F.when(hashed, F.concat(F.array(step), x["way"])).otherwise(x["way"])
            return F.struct((x["pos"] * RUN + i).alias("pos"), kid.alias("node"), way.alias("way"))

        return F.transform(kids, one)

    return below


def _unfold(blocks: DataFrame) -> DataFrame:
    """The nodes of all blocks as rows: tree, pos, node, way, top, root."""
    opened = F.array(F.struct(F.col("pos"), F.col("node"), F.col("way")))
    for level in reversed(range(LEVELS)):
        opened = F.flatten(F.transform(opened, _unfolder(F.col("size") > RUN**level)))
    return blocks.select("tree", "top", "root", F.explode(opened).alias("x")).select("tree", "x.*", "top", "root")


def ways_to_root(nodes: DataFrame, higher_tree: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """For ``nodes`` (tree, pos, size, node with field hash) the way from each one to the root.

    Returns tree, pos, node, way (steps from the node upwards), top (its tree's root) and
    root. These two differ if ``higher_tree`` joins the trees: a function from (tree, hash)
    to (tree, way, top, root).
    """
    blocks = saved(_blocks(nodes), "tree-blocks")
    if not blocks.where(F.col("size") > BLOCK).isEmpty():
        next_nodes = blocks.select("tree", "pos", F.ceil(F.col("size") / BLOCK).alias("size"),
                                   F.struct(F.col("node")["hash"].alias("hash")).alias("node"))
        above = ways_to_root(next_nodes, higher_tree)
        return _unfold(_with_way(blocks, above, ["tree", "pos"]))
    top = F.col("node")["hash"]
    if higher_tree is None:
        return _unfold(blocks.select("*", F.array().cast(f"array<{_STEP}>").alias("way"), top.alias("top"), top.alias("root")))
    return _unfold(_with_way(blocks, higher_tree(blocks.select("tree", top.alias("hash"))), ["tree"]))


def _join_trees(roots: DataFrame) -> DataFrame:
    """The tree over ``roots`` (tree, hash), ordered by the trees' names, null first."""
    rows = ranked(roots.select(F.lit(0).alias("all"), "tree", "hash"), "all", ["tree"])
    nodes = rows.select(F.col("all").alias("tree"), "pos", "size", F.struct("hash", F.col("tree").alias("name")).alias("node"))
    return ways_to_root(nodes).select(F.col("node")["name"].alias("tree"), "way", F.col("node")["hash"].alias("top"), "root")


def prove_rows(docs: DataFrame, found: Column | None = None,
               columns: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text"), group: str = "lang", order: str = "doc_id") -> DataFrame:
    """A hash, a proof and a check for each row of ``docs``.

    Each row's ``columns`` make its leaf. Leaves of a ``group`` ascend by ``order`` (null
    first; rows equal in it by their leaf) and form a tree; the groups' roots, by group in
    bytewise order with null first, form the tree above. ``found`` is the text that a later
    reader found in place of column text; the check folds the leaf made with it up to the
    root. Returns doc_id, leaf, subroot, root, proof_sha256 (hash of all hashes beside the
    row's way), folded_root and verified. Repeated rows each have a leaf. An empty table has no rows and no root.
    Other columns are ignored.
    """
    values = {x: F.col(x) for x in columns}
    leaf = digest(row_text(list(values.values())))
    changed = F.lit(None).cast("string")
    if found is not None:
        changed = F.when(~found.eqNullSafe(F.col("text")), digest(row_text(list((values | {"text": found}).values()))))
    rows = saved(docs.select(F.col(group).cast("string").alias("tree"), F.col(order).alias("id"), leaf.alias("hash"),
                             changed.alias("changed")).withColumn("row", F.monotonically_increasing_id()), "leaves")
    if rows.isEmpty():
        return rows.selectExpr("id doc_id", "hash leaf", "hash subroot", "hash root", "hash proof_sha256",
                               "hash folded_root", "true verified")
    nodes = ranked(rows, "tree", ["id", "hash", "row"]).select(
        "tree", "pos", "size", F.struct("hash", "id", "changed").alias("node"))
    ways = ways_to_root(nodes, _join_trees)
    beside = F.array_join(F.transform("way", lambda x: F.concat(x["before"], x["after"])), "")
    folded = F.aggregate("way", F.coalesce(F.col("node")["changed"], F.col("node")["hash"]),
                         lambda below, x: digest(F.concat(x["before"], below, x["after"])))
    return (ways.select(F.col("node")["id"].alias("doc_id"), F.col("node")["hash"].alias("leaf"), F.col("top").alias("subroot"),
                        "root", digest(beside).alias("proof_sha256"), folded.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
