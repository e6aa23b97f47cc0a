"""Connected components of linked records, by alternating star contractions.

Records may be linked directly (``link_components``) or through shared keys
(``connected_components``: a record is joined to each of its keys, and a key
hangs all its records on the smallest one), so a key shared by a huge number
of records costs one edge per record instead of a quadratic number of pairs.

One round rewires every node's larger neighbours to the smallest node it
knows, then every node's smaller neighbours likewise.  Both steps are a
map-side ``min`` and a join, never a collected neighbour list, so a very
common node stays balanced, and the number of rounds grows with the logarithm
of the longest chain.  Edges are checkpointed each round, so the lineage stays
short and a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwise.session import ensure_checkpoint_dir


def _downward(a, b):
    return F.greatest(a, b).alias("u"), F.least(a, b).alias("v")


def _larger_to_smallest(edges: DataFrame) -> DataFrame:
    """Each node passes its smallest neighbour (or itself) to the neighbours above it."""
    both = edges.select(F.col("u").alias("n"), F.col("v").alias("o")).unionByName(
        edges.select(F.col("v").alias("n"), F.col("u").alias("o"))
    )
    smallest = both.groupBy("n").agg(F.min("o").alias("s"))
    upward = edges.select(F.col("v").alias("n"), F.col("u").alias("o"))
    return upward.join(smallest, "n").select(F.col("o").alias("u"), F.least("n", "s").alias("v")).distinct()


def _smaller_to_smallest(edges: DataFrame) -> DataFrame:
    """Each node hangs itself and the neighbours below it on the smallest of them."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("s"))
    below = edges.join(smallest, "u").where(F.col("v") > F.col("s")).select(F.col("v").alias("u"), F.col("s").alias("v"))
    return below.unionByName(smallest.select("u", F.col("s").alias("v"))).distinct()


def link_components(links: DataFrame, a: str = "a", b: str = "b", max_rounds: int | None = None) -> DataFrame:
    """(node, component) of every node on a link, where component is the smallest node reachable.

    Links need no direction; repeated links and links of a node to itself change nothing, and links
    with a NULL end are ignored.  A node linked only to itself is not returned.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = links.select(*_downward(F.col(a), F.col(b))).where(F.col(a).isNotNull() & F.col(b).isNotNull())
    edges = edges.where("u > v").distinct().checkpoint(eager=True)
    seen, rounds = None, 0
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == seen or now[0] == 0:
            break
        if max_rounds is not None and rounds >= max_rounds:
            raise RuntimeError(f"components did not settle within {max_rounds} rounds")
        seen, rounds = now, rounds + 1
        edges = _smaller_to_smallest(_larger_to_smallest(edges)).checkpoint(eager=True)
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )


def connected_components(edges: DataFrame, node: str = "node", key: str = "key", max_rounds: int | None = None) -> DataFrame:
    """(node, component) where component = smallest node id of the node's component.

    ``edges`` holds (node, key) rows; rows with a NULL key are ignored but the
    node still appears (as its own component) when it has no other edge.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    e = edges.select(F.col(node).alias("n"), F.col(key).alias("k")).distinct().checkpoint(eager=True)
    linked = e.where(F.col("k").isNotNull())
    hubs = linked.groupBy("k").agg(F.min("n").alias("hub"))
    found = link_components(linked.join(hubs, "k"), "n", "hub", max_rounds)
    return (
        e.select("n").distinct().join(found, F.col("n") == F.col("node"), "left")
        .select(F.col("n").alias(node), F.coalesce("component", "n").alias("component"))
    )


def groups_of_two_or_more(components: DataFrame, node: str, group_col: str = "group_id") -> DataFrame:
    """Members of components with at least two nodes, with the component size."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("group_size")).where(F.col("group_size") > 1)
    return components.join(sizes, "component").select(
        node, F.col("component").alias(group_col), F.col("group_size").cast("bigint")
    )
