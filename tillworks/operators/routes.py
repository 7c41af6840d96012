"""Multi-source shortest paths that converge in few iterations, even on very deep graphs.

Each iteration relaxes every vertex's incoming edges. It also replaces the vertex's predecessors with their own
predecessors, provided the in-degree stays low, which doubles the distance that the next iteration covers. This is
pointer jumping with multiple pointers: chains, ladders and other narrow graphs take O(log depth) iterations. A
vertex with a high in-degree keeps its edges, which costs one iteration for each such vertex on a route.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    flatten,
    get,
    inline,
    least,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tillworks.functions.columns import evaluate_once
from tillworks.operators.joins import skewed_join
from tillworks.scratch import drop_materialized, materialize

LOW_IN_DEGREE = 16


def route(depth: Column, source: Column) -> Column:
    """Build a route struct that sorts by length, then by source."""
    return struct(depth.cast("long").alias("depth"), source.alias("source"))


def shortest_routes(
    edges: DataFrame, sources: DataFrame, few: int = LOW_IN_DEGREE
) -> DataFrame:
    """Return (vertex, route) with the shortest route to each reachable vertex.

    ``edges`` has the columns (target, origin, length), and ``sources`` has (vertex, route).
    """
    edge_groups = edges.filter(col("target") != col("origin")).groupBy(
        col("target").alias("vertex"), "origin"
    )
    edges = materialize(edge_groups.agg(F.min("length").cast("long").alias("length")))
    hubs = materialize(edges.groupBy("vertex").count().filter(col("count") > few))
    fixed = materialize(skewed_join(edges, hubs, "vertex", "left_semi"))
    jump_edges = skewed_join(edges, hubs, "vertex", "left_anti").withColumn(
        "input", _incoming_edge(col("origin"))
    )
    vertices = jump_edges.unionByName(sources, allowMissingColumns=True).unionByName(
        hubs, allowMissingColumns=True
    )
    in_edges = when(F.max("count").isNull(), collect_list("input")).alias("inputs")
    state = materialize(
        vertices.groupBy("vertex").agg(F.min("route").alias("route"), in_edges)
    )
    while True:
        previous_state = state
        state = materialize(_next_pass(state, fixed, few))
        drop_materialized(previous_state)
        if state.filter("improved").isEmpty():
            drop_materialized(edges, hubs, fixed)
            return state.filter(col("route").isNotNull()).select("vertex", "route")


def _incoming_edge(origin: Column, extra_length: Column | int = 0) -> Column:
    return struct(
        origin.alias("origin"), (col("length") + extra_length).alias("length")
    )


def _next_pass(state: DataFrame, fixed: DataFrame, few: int) -> DataFrame:
    """Run one iteration of edge relaxation and pointer jumping.

    ``inputs`` is null for a vertex whose edges are in ``fixed``. A vertex missing from ``state`` is unreachable.
    """
    jump_edges = state.select("vertex", inline("inputs"), lit(True).alias("moves"))
    origins = state.select(col("vertex").alias("origin"), "route", "inputs")
    candidate = when(
        col("route").isNotNull(),
        route(col("route.depth") + col("length"), col("route.source")),
    )
    two_hop_edges = transform(
        "inputs", lambda edge: _incoming_edge(edge["origin"], edge["length"])
    )
    next_edges = when(
        col("moves"), coalesce(two_hop_edges, array(_incoming_edge(col("origin"))))
    )
    joined = skewed_join(
        jump_edges.union(fixed.withColumn("moves", lit(False))), origins, "origin"
    )
    messages = joined.select(
        "vertex", candidate.alias("offer"), next_edges.alias("beyond")
    )

    by_vertex = state.unionByName(messages, allowMissingColumns=True).groupBy("vertex")
    min_aggs = [F.min(name).alias(name) for name in ("route", "offer", "inputs")]
    merged = by_vertex.agg(
        *min_aggs, sort_array(flatten(collect_list("beyond"))).alias("beyond")
    )

    def is_shortest(edge: Column, index: Column) -> Column:
        return (edge["origin"] != col("vertex")) & ~edge["origin"].eqNullSafe(
            get("beyond", index - 1)["origin"]
        )

    jumped = col("jumped")
    best_route = least("route", "offer")
    can_jump = col("inputs").isNotNull() & (size(jumped) <= few)
    return merged.withColumn(
        "jumped", evaluate_once(F.filter("beyond", is_shortest))
    ).select(
        "vertex",
        best_route.alias("route"),
        when(can_jump, jumped).otherwise(col("inputs")).alias("inputs"),
        (~best_route.eqNullSafe(col("route"))).alias("improved"),
    )
