"""Merkle manifest of a dataset: one digest for all rows, and a proof for each.

The digests of a group's rows, in order, are the leaves of a tree; consecutive
nodes are hashed together, level by level, until one is left.  The groups' last
nodes are the leaves of one more tree, whose last node is the root of the dataset.
A row that comes with its proof can be checked against the root alone.

Each level is a join of the nodes with themselves: a node's siblings have indices
that follow from its own (for pairs, the index with its last bit flipped).  The
nodes in the first slot then hand on the parents.  On the way back down, every node
puts its own siblings before the path of its parent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.ordering import with_global_rank
from .tasks import stored


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of values: each as its length in bytes, a colon and its text; a
    null one as a hyphen."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[
        F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]), 256)


def _hex(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def fold(digest: Column, steps: Column) -> Column:
    """The root that a leaf leads to, given the siblings on its way."""
    return F.aggregate(steps, digest, lambda own, s: F.sha2(F.concat(_hex(s["before"]), own, _hex(s["after"])), 256))


def proof_digest(steps: Column) -> Column:
    """SHA-256 of all siblings on the way, from the leaf up."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: _hex(F.concat(s["before"], s["after"]))), ""), 256)


def _with_siblings(nodes: DataFrame, fan_out: int) -> DataFrame:
    """Adds the ``step`` of each node: what stands before and after it under its
    parent.  A node that is alone in its tree has none."""
    slot = F.col("at") % fan_out
    met, others = nodes, []
    for shift in range(1, fan_out):
        # For pairs this is the index with its last bit flipped.
        place = F.col("at") - slot + (slot + shift) % fan_out
        sibling = nodes.select("tree", F.col("at").alias("_place"), F.col("digest").alias(f"_digest{shift}"))
        met = met.withColumn("_place", place).join(sibling, ["tree", "_place"], "left").drop("_place")
        others.append(F.struct(((slot + shift) % fan_out).alias("slot"), F.col(f"_digest{shift}").alias("digest")))
    found = F.sort_array(F.filter(F.array(*others), lambda o: o["digest"].isNotNull()))
    side = lambda keep: F.unhex(F.array_join(F.transform(F.filter(found, keep), lambda o: o["digest"]), ""))
    step = F.struct(side(lambda o: o["slot"] < slot).alias("before"), side(lambda o: o["slot"] > slot).alias("after"))
    return met.withColumn("step", F.when(F.col("size") > 1, step)).select(*nodes.columns, "step")


def _climb(leaves: DataFrame, fan_out: int) -> tuple[list[DataFrame], DataFrame]:
    """All levels under the last nodes, and the last node of each tree.
    ``leaves`` has tree, at (index in its tree), size (of its tree) and digest."""
    largest = leaves.agg(F.max("size")).first()[0] or 1
    levels, nodes = [], leaves
    while largest > 1:
        level = stored(_with_siblings(nodes, fan_out), "merkle_level")
        levels.append(level)
        joined = F.sha2(F.concat("digest", _hex(F.col("step.after"))), 256)
        nodes = level.where(F.col("at") % fan_out == 0).select(
            "tree", F.floor(F.col("at") / fan_out).alias("at"), F.ceil(F.col("size") / fan_out).alias("size"),
            F.when(F.col("size") > 1, joined).otherwise(F.col("digest")).alias("digest"))
        largest = -(-largest // fan_out)
    return levels, nodes


def _descend(levels: list[DataFrame], tops: DataFrame, fan_out: int) -> DataFrame:
    """Rows of the lowest level with the ``steps`` up to ``tops`` (tree, steps)
    and beyond, as the tops have them."""
    paths = tops.withColumn("at", F.lit(0).cast("long"))
    for level in reversed(levels):
        above = paths.select("tree", F.col("at").alias("_parent"), F.col("steps").alias("_above"))
        own = F.when(F.col("step").isNull(), F.col("_above")).otherwise(F.concat(F.array("step"), "_above"))
        paths = level.withColumn("_parent", F.floor(F.col("at") / fan_out)).join(above, ["tree", "_parent"]).withColumn(
            "steps", own).drop("_parent", "_above", "step")
    return paths


def prove(rows: DataFrame, digest_col: str, group_col: str, order_col: str, fan_out: int = 2) -> DataFrame:
    """Adds to every row the last node of its group (``subroot``), the ``root`` of
    all rows and its ``steps``: per level, the digests before and after it.

    Leaves follow ``order_col`` within ``group_col``, groups follow their value;
    nulls come first.  Rows that share an order value follow their digests; equal
    rows are leaves of their own.  A run with fewer than ``fan_out`` nodes is hashed
    as it is; a group of one row is its own last node.  An empty table gives no
    rows.  Columns of ``rows`` may have any names but those that are added.
    """
    # Names of the caller stay inside one column while the trees are built.
    leaves = rows.select(F.struct("*").alias("_row"), F.col(group_col).alias("_group"), F.col(order_col).alias("_order"),
                         F.col(digest_col).alias("digest"))
    leaves = stored(leaves, "merkle_leaves").withColumn("_tie", F.monotonically_increasing_id())
    order = [F.col("_group").asc_nulls_first(), F.col("_order").asc_nulls_first(), F.col("digest"), F.col("_tie")]
    ranked = with_global_rank(leaves, order, "_rank").drop("_order", "_tie")
    groups = ranked.groupBy("_group").agg(F.min("_rank").alias("_start"), F.count(F.lit(1)).alias("size"))
    groups = stored(with_global_rank(groups, [F.col("_start")], "_nth"), "merkle_groups").select(
        F.col("_group").alias("_of"), "_start", "size", (F.col("_nth") - 1).alias("tree"))
    leaves = ranked.join(groups, F.col("_group").eqNullSafe(F.col("_of"))).select(
        "tree", (F.col("_rank") - F.col("_start")).alias("at"), "size", "digest", "_row")

    levels, subroots = _climb(leaves, fan_out)
    subroots = stored(subroots.select("tree", "digest"), "merkle_subroots")
    count = groups.select(F.count(F.lit(1)).alias("size"))
    upper = subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("at"), "digest").crossJoin(
        F.broadcast(count)).select("tree", "at", "size", "digest")
    upper_levels, root = _climb(upper, fan_out)
    nothing = F.array().cast("array<struct<before:binary,after:binary>>")
    tops = _descend(upper_levels, root.select("tree", nothing.alias("steps")), fan_out) if upper_levels else \
        upper.withColumn("steps", nothing)
    tops = stored(tops.select(F.col("at").alias("tree"), "steps"), "merkle_tops")
    proven = _descend(levels, tops, fan_out) if levels else leaves.join(tops, "tree")
    ends = stored(subroots.withColumnRenamed("digest", "subroot").crossJoin(
        F.broadcast(root.select(F.col("digest").alias("root")))), "merkle_ends")
    return proven.join(ends, "tree").select("_row.*", "subroot", "root", "steps")
