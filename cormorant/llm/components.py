"""Connected components of an edge table, and of rows that share index keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cormorant.session import StoredTable, shared_dir


def _nearest(neighbours: DataFrame) -> StoredTable:
    """The smallest vertex ``m`` around each ``u``, itself included, in a table (u, v) of neighbours."""
    nearest = neighbours.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return StoredTable(nearest, "components")


def _large_star(edges: StoredTable) -> StoredTable:
    """Link each larger neighbour of a vertex to the smallest one around it."""
    both = edges.rows.unionByName(edges.rows.select(F.col("v").alias("u"), F.col("u").alias("v")))
    nearest = _nearest(both)
    out = StoredTable(both.join(nearest.rows, "u").where("v > u")
                      .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct(), "components")
    nearest.remove()
    return out


def _small_star(edges: StoredTable) -> StoredTable:
    """Link a vertex and its smaller neighbours to the smallest of them."""
    nearest = _nearest(edges.rows)
    near = edges.rows.join(nearest.rows, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
    out = StoredTable(near.where("u <> v").distinct(), "components")
    nearest.remove()
    return out


def _all_stars(edges: DataFrame) -> bool:
    """Whether every ``u`` has one ``v`` and no ``v`` is a ``u`` elsewhere."""
    ends = edges.select("u").unionByName(edges.select(F.col("v").alias("u")).distinct())
    return ends.groupBy("u").count().where("count > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest vertex of each component.

    ``edges`` has two bigint columns ``u`` and ``v``; direction, repeats and
    self-links don't matter, rows with a null end are ignored.  Returns one row
    per vertex that has a link to another one: ``vertex``, ``component``.

    Alternates large-star and small-star steps until each vertex points
    straight at the smallest one of its component.  Vertices only ever take
    smaller neighbours, so the number of edges never grows.  Both sides of each
    step's join come from stored tables, so adaptive execution can split the
    rows of a vertex with very many links.
    """
    now = StoredTable(edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                      .distinct(), "components")
    while not _all_stars(now.rows):
        large = _large_star(now)
        now.remove()
        now = _small_star(large)
        large.remove()
    ends = now.rows.select(F.col("u").alias("vertex"), F.col("v").alias("component"))
    return ends.unionByName(now.rows.select(F.col("v").alias("vertex"), F.col("v").alias("component")).distinct())


def components_by_key(nodes: DataFrame, facts: Sequence[str], may_link: Column,
                      verify: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Components (vertex, component) of nodes in which similar ones share at least one key.

    ``nodes`` has ``node`` (bigint), ``keys`` (an array), ``rank`` and the columns
    in ``facts``.  ``may_link`` is a cheap test of a pair, on those columns with
    the suffixes ``_u`` and ``_v``.  ``verify`` takes the pairs (u, v) that pass
    and returns those that are linked.

    First every key's nodes are compared only with the one of lowest rank, which
    joins most groups at once.  Then all pairs that share a key but are still in
    different components are compared, so no link between components is missed.
    """
    shared_dir(nodes.sparkSession)
    u_facts, v_facts = (nodes.select(F.col("node").alias(s), *[F.col(c).alias(f"{c}_{s}") for c in facts])
                        for s in "uv")
    entries = nodes.select(F.explode("keys").alias("key"), F.col("node").alias("v"), "rank")
    stars = (entries.groupBy("key").agg(F.min(F.struct("rank", "v")).alias("u"), F.count(F.lit(1)).alias("n"))
             .where("n > 1").select("key", F.col("u.v").alias("u")).checkpoint())
    shared = entries.drop("rank").join(stars, "key").checkpoint()
    tried = (shared.where("u <> v").select("u", "v").distinct().checkpoint()
             .join(u_facts, "u").join(v_facts, "v").where(may_link).select("u", "v").checkpoint())
    links = verify(tried).checkpoint()
    components = StoredTable(connected_components(links), "components").rows
    labelled = shared.join(components, F.col("v") == F.col("vertex"), "left").select(
        "key", "v", F.coalesce("component", "v").alias("component_v")).checkpoint()
    mixed = labelled.groupBy("key").agg(F.min("component_v").alias("a"), F.max("component_v").alias("b"))
    right = labelled.join(mixed.where("a < b").select("key").checkpoint(), "key").join(v_facts, "v").checkpoint()
    left = right.select("key", *[F.col(c).alias(c[:-1] + "u") for c in right.columns if c != "key"])
    cross = (left.join(right, "key").where("component_u <> component_v AND u < v").where(may_link)
             .select("u", "v").distinct().checkpoint())
    if cross.isEmpty():
        return components
    return StoredTable(connected_components(links.unionByName(verify(cross))), "components").rows
