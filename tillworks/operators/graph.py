"""Graph algorithms built on iterative joins. Each iteration is materialized to shared storage to truncate lineage.

Nodes that share a value (a name, a cluster, a path) are linked through that value rather than pairwise.
The number of iterations is logarithmic in the length of the longest chain.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from tillworks.operators.joins import skewed_join
from tillworks.scratch import drop_materialized, materialize

PASSES_PER_SEED = 4


def connected_components(links: DataFrame, member_col: str, link_col: str) -> DataFrame:
    """Group members that are transitively connected by shared, non-null ``link_col`` values.

    Returns one row per member with ``group_id`` (the smallest member of its component), ``n_members`` and
    ``n_links`` (the component's distinct member and ``link_col`` counts).
    """
    links = materialize(
        links.select(
            F.col(member_col).alias("node"), F.col(link_col).alias("via")
        ).distinct()
    )
    # Build a star per link value: its smallest member is the hub, and every other member gets one edge to it.
    hubs = (
        links.filter(F.col("via").isNotNull())
        .groupBy("via")
        .agg(F.min("node").alias("other"))
    )
    hubs = materialize(hubs)
    labels = component_labels(skewed_join(links, hubs, "via").select("node", "other"))

    link_counts = links.select("node", lit(0).alias("n_owned")).union(
        hubs.select("other", lit(1))
    )
    members = (
        link_counts.groupBy("node")
        .agg(F.sum("n_owned").alias("n_owned"))
        .join(labels, "node", "left")
    )
    members = materialize(members.withColumn("label", coalesce("label", "node")))
    component_stats = members.groupBy("label").agg(
        F.min("node").alias("group_id"),
        count("*").alias("n_members"),
        F.sum("n_owned").alias("n_links"),
    )
    members_with_stats = skewed_join(members, component_stats, "label")
    return members_with_stats.select(
        F.col("node").alias(member_col), "group_id", "n_members", "n_links"
    )


def component_labels(edges: DataFrame) -> DataFrame:
    """Label each node in a (node, other) edge list with a representative of its connected component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node is relabelled with the lowest-hash
    node among itself and its neighbours. Each iteration removes a constant fraction of the nodes, even on chains.
    The seed is reused for several iterations so that a hub can adopt a low hash and then absorb all its neighbours.
    """
    label_maps, edges = [], _deduplicate_edges(edges)
    while not edges.isEmpty():
        label_maps.append(
            materialize(
                _min_hash_neighbours(edges, seed=len(label_maps) // PASSES_PER_SEED)
            )
        )
        previous_edges = edges
        edges = _deduplicate_edges(_relabel_edges(edges, label_maps[-1]))
        drop_materialized(previous_edges)
    return (
        reduce(_compose_labels, reversed(label_maps))
        if label_maps
        else edges.toDF("node", "label")
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    non_loops = edges.filter(F.col("node") != F.col("other"))
    canonical = non_loops.select(
        least("node", "other").alias("node"), greatest("node", "other").alias("other")
    )
    return materialize(canonical.distinct())


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Return (node, label) rows, where the label is the lowest-hash node among the node and its neighbours."""
    hashed = [
        struct(xxhash64(col, lit(seed)).alias("hash"), F.col(col).alias("label"))
        for col in edges.columns
    ]
    candidates = edges.select(
        explode(array("node", "other")).alias("node"), least(*hashed).alias("offer")
    )
    return candidates.groupBy("node").agg(
        min_by("offer.label", "offer.hash").alias("label")
    )


def _relabel_edges(edges: DataFrame, label_map: DataFrame) -> DataFrame:
    with_node_label = skewed_join(edges, label_map.toDF("node", "new_node"), "node")
    with_both_labels = skewed_join(
        with_node_label,
        label_map.toDF("other", "new_other"),
        "other",
        sample_from=edges,
    )
    return with_both_labels.select(
        F.col("new_node").alias("node"), F.col("new_other").alias("other")
    )


def _compose_labels(later: DataFrame, earlier: DataFrame) -> DataFrame:
    joined = skewed_join(earlier, later.toDF("label", "final"), "label", "left")
    return joined.select("node", coalesce("final", "label").alias("label"))


def find_roots(nodes: DataFrame) -> DataFrame:
    """Find the root of each node in a (node, parent) table. Every parent must also appear as a node.

    Returns (node, root, hops); root and hops are null if the node's ancestor chain enters a cycle. Pointer
    jumping doubles ``jump_length`` in each iteration; all nodes fewer hops than that from a root are resolved.
    """
    is_resolved = F.col("arrived")
    state = materialize(
        nodes.select(
            "node",
            coalesce("parent", "node").alias("ahead"),
            F.col("parent").isNotNull().cast("long").alias("hops"),
            F.col("parent").isNull().alias("arrived"),
        )
    )
    jump_length = 1
    n_unresolved = state.filter(~is_resolved).count()
    while n_unresolved:
        previous_state = state
        state = materialize(_jump_pointers(state))
        drop_materialized(previous_state)
        n_newly_resolved = n_unresolved - state.filter(~is_resolved).count()
        # A longer chain would have resolved a node at every depth just covered. Otherwise only cycles remain.
        if n_newly_resolved < jump_length:
            break
        jump_length = 2 * jump_length
        n_unresolved = n_unresolved - n_newly_resolved
    root = when(is_resolved, F.col("ahead"))
    hops = when(is_resolved, F.col("hops"))
    return state.select("node", root.alias("root"), hops.alias("hops"))


def _jump_pointers(state: DataFrame) -> DataFrame:
    """Run one pointer-jumping step, replacing each pointer with its target's pointer. Roots point to themselves."""
    jumps = state.toDF("ahead", "beyond", "length", "ends_at_root")
    return skewed_join(state, jumps, "ahead", "left").select(
        "node",
        F.col("beyond").alias("ahead"),
        (F.col("hops") + F.col("length")).alias("hops"),
        F.col("ends_at_root").alias("arrived"),
    )
