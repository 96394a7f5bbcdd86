"""Hierarchies stored as edge tables (node, parent) or successor links.

Both walks are iterative joins.  Every round's frontier is checkpointed
(reliably, to the shared checkpoint folder) so the plan never grows with
the depth, and a lost executor only recomputes the last round.
"""

from __future__ import annotations

from itertools import count

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cormorant.operators.ordering import row_number_within
from cormorant.session import shared_dir


def _cut(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def hierarchy_levels(edges: DataFrame, node: str = "node_id", parent: str = "parent_id") -> DataFrame:
    """Root, level and left-to-right position of every node reachable from a root.

    A node whose parent is null or not a node is a root (level 0).  The
    walk goes down one level per round (a join of the frontier with the
    child edges, checkpointed), carrying each node's path of node ids from
    its root.  Positions within (root, level) follow those paths compared
    element by element, numbered once at the end with the skew-safe
    range numbering, so even one huge level of one huge tree is spread over
    many tasks.  Paths are as long as the depth, so very deep chains cost
    depth-squared storage.  Output:
    node, root_id, level, pos (0-based).
    """
    e = edges.select(F.col(node).alias("n"), F.col(parent).alias("p")).where(F.col("n").isNotNull())
    nodes = e.select(F.col("n").alias("__pn")).distinct()
    with_parent = e.join(nodes, F.col("p") == F.col("__pn"), "left")
    is_root = F.col("p").isNull() | F.col("__pn").isNull()
    children = _cut(with_parent.where(~is_root).select("n", "p"))
    level0 = with_parent.where(is_root).select("n", F.col("n").alias("root_id"), F.lit(0).alias("level"),
                                               F.array(F.col("n")).alias("path"))
    levels = [_cut(level0)]
    frontier = levels[0]
    for lvl in count(1):
        up = frontier.select(F.col("n").alias("p"), "root_id", F.col("path").alias("__ppath"))
        nxt = _cut(children.join(up, "p").select(
            "n", "root_id", F.lit(lvl).alias("level"), F.concat(F.col("__ppath"), F.array(F.col("n"))).alias("path")))
        if nxt.isEmpty():
            break
        levels.append(nxt)
        frontier = nxt
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    numbered = row_number_within(out, ["root_id", "level"], [F.col("path").asc()], "__rn")
    return numbered.select(F.col("n").alias(node), "root_id", F.col("level").cast("int").alias("level"),
                           (F.col("__rn") - 1).cast("bigint").alias("pos"))


def hierarchy_depth(levels: DataFrame, node: str = "node_id") -> DataFrame:
    """Nodes on the longest downward path from each root (a lone root has depth 1)."""
    return levels.groupBy("root_id").agg((F.max("level") + 1).cast("int").alias("depth"))


def detect_cycles(links: DataFrame, node: str = "node_id", succ: str = "next_id") -> DataFrame:
    """Whether following the single successor link from each node never ends.

    Pointer doubling: after round r every node points 2^r steps ahead, or
    to null when its walk stopped earlier.  After ceil(log2 n) + 1 rounds
    a non-null pointer means the walk ran at least n steps, which is only
    possible inside or into a cycle.
    """
    nodes = links.select(F.col(node).alias("n")).where(F.col("n").isNotNull()).distinct()
    ptr = (links.select(F.col(node).alias("n"), F.col(succ).alias("s"))
                .join(nodes.select(F.col("n").alias("s")), "s", "left_semi"))
    ptr = nodes.join(ptr, "n", "left").select("n", F.col("s").alias("to"))
    ptr = _cut(ptr)
    n = ptr.count()
    rounds = max(1, math.ceil(math.log2(max(n, 2)))) + 1
    for _ in range(rounds):
        hop = ptr.select(F.col("n").alias("to"), F.col("to").alias("__to2"))
        ptr = _cut(ptr.join(hop, "to", "left").select("n", F.col("__to2").alias("to")))
    return ptr.select(F.col("n").alias(node), F.col("to").isNotNull().alias("endless"))
