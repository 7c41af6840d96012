"""Compute data lineage from (node, path) rows describing what each node reads and writes.

A node is upstream of another if it writes a path that the other reads. A path is cold if it has few writers or few
readers, so its writer-reader pairs number at most ``HOT_PATH_THRESHOLD`` times its rows. All other paths are hot
and are processed in aggregate, without enumerating their pairs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    getbit,
    least,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    when,
)

from tillworks.operators.joins import skewed_join
from tillworks.operators.routes import route, shortest_routes
from tillworks.scratch import materialize

HOT_PATH_THRESHOLD = 16
# A set of up to this many hot paths is "narrow": inclusion-exclusion needs at most 63 subsets.
MAX_NARROW_PATHS = 6


def compute_lineage(
    endpoints: DataFrame, nodes: DataFrame, busy_above: int = HOT_PATH_THRESHOLD
) -> DataFrame:
    """Return each node's direct upstream count (``n_feeders``), nearest ``source`` and ``depth`` from that source.

    ``endpoints`` has the columns node, path and writes (false for a read). A source is a node with no upstream
    nodes; distance ties go to the smallest source. Depth and source are null for nodes unreachable from any source.
    """
    endpoints = materialize(_linked_endpoints(endpoints, busy_above))
    upstream_counts = materialize(_count_upstream_nodes(endpoints, nodes))
    return upstream_counts.join(
        _find_nearest_sources(endpoints, upstream_counts), "node", "left"
    )


def _linked_endpoints(endpoints: DataFrame, busy_above: int) -> DataFrame:
    """Return the distinct endpoints of paths that are both written and read.

    ``busy`` flags hot paths, and ``on_larger_side`` flags the path's writers or readers, whichever are more numerous.
    """
    endpoints = materialize(endpoints.select("node", "path", "writes").distinct())
    n_writers = count_if("writes")
    n_readers = count_if(~col("writes"))
    path_stats = endpoints.groupBy("path").agg(
        least(n_writers, n_readers).alias("n_fewer"),
        (n_writers > n_readers).alias("mostly_written"),
    )
    return skewed_join(endpoints, path_stats.filter(col("n_fewer") > 0), "path").select(
        *endpoints.columns,
        (col("n_fewer") > busy_above).alias("busy"),
        (col("writes") == col("mostly_written")).alias("on_larger_side"),
    )


def _count_upstream_nodes(endpoints: DataFrame, nodes: DataFrame) -> DataFrame:
    """Count the distinct nodes directly upstream of each node."""
    hot = endpoints.filter("busy")
    hot_path_sets = hot.groupBy("node").agg(
        _collect_paths(True).alias("written"), _collect_paths(False).alias("read")
    )
    # There are usually no hot paths. In that case limit(0) lets Spark prune the hot-path steps from the plan.
    hot_path_sets = (
        hot_path_sets.limit(0) if hot.isEmpty() else materialize(hot_path_sets)
    )
    counts = (
        nodes.select("node", lit(0).alias("n_feeders"))
        .union(_cold_path_pairs(endpoints, hot_path_sets).select("node", lit(1)))
        .union(_count_hot_path_upstreams(hot_path_sets))
    )
    return counts.groupBy("node").agg(F.sum("n_feeders").alias("n_feeders"))


def _collect_paths(is_write: bool) -> Column:
    """Aggregate the paths a node writes (or reads) into a sorted array, bounded by the node's single document."""
    return sort_array(collect_list(when(col("writes") == is_write, col("path"))))


def _count_hot_path_upstreams(path_sets: DataFrame) -> DataFrame:
    """Count upstream nodes over hot paths by grouping nodes with identical path sets and summing the group sizes.

    Narrow sets are counted against each other by inclusion-exclusion. A pairwise join is only used when
    either set has more than ``MAX_NARROW_PATHS`` paths, and so too many subsets.
    """
    writers = path_sets.filter(size("written") > 0).groupBy("written").count()
    readers = path_sets.filter(size("read") > 0).select("read").distinct()
    is_narrow_writer = size("written") <= MAX_NARROW_PATHS
    is_narrow_reader = size("read") <= MAX_NARROW_PATHS
    partial_counts = (
        _count_by_subsets(
            readers.filter(is_narrow_reader), writers.filter(is_narrow_writer)
        )
        .union(
            _count_by_pairs(
                readers.filter(is_narrow_reader), writers.filter(~is_narrow_writer)
            )
        )
        .union(_count_by_pairs(readers.filter(~is_narrow_reader), writers))
    )
    totals = partial_counts.groupBy("read").agg(F.sum("count").alias("n_writers"))
    self_loop = arrays_overlap("read", "written").cast("int")
    return skewed_join(path_sets, totals, "read").select(
        "node", (col("n_writers") - self_loop).alias("n_feeders")
    )


def _count_by_subsets(readers: DataFrame, writers: DataFrame) -> DataFrame:
    """Return (read, count) inclusion-exclusion terms that sum to the number of nodes writing any path in ``read``."""
    counts = (
        writers.withColumn("paths", _explode_subsets("written"))
        .groupBy("paths")
        .agg(F.sum("count").alias("count"))
    )
    signed = (
        when(size("paths") % 2 == 1, col("count"))
        .otherwise(-col("count"))
        .alias("count")
    )
    return skewed_join(
        readers.withColumn("paths", _explode_subsets("read")), counts, "paths"
    ).select("read", signed)


def _explode_subsets(array_col: str) -> Column:
    """Explode a non-empty array into one row per non-empty subset, preserving element order."""
    masks = expr(f"sequence(1, shiftleft(1, size({array_col})) - 1)")
    return explode(
        transform(
            masks, lambda mask: F.filter(array_col, lambda _, i: getbit(mask, i) == 1)
        )
    )


def _count_by_pairs(readers: DataFrame, writers: DataFrame) -> DataFrame:
    """Return a (read, count) row for each group of writers that shares a path with ``read``."""
    readers = readers.withColumn("path", explode("read"))
    writers = writers.withColumn("path", explode("written"))
    return (
        skewed_join(readers, writers, "path", both_sides=True)
        .drop("path")
        .distinct()
        .select("read", "count")
    )


def _cold_path_pairs(endpoints: DataFrame, hot_path_sets: DataFrame) -> DataFrame:
    """Return the distinct (node, parent) pairs that are linked by a cold path but not by any hot path."""
    cold = endpoints.filter(~col("busy")).join(hot_path_sets, "node", "left")
    endpoint = struct("node", "written", "read")
    larger_side = cold.filter("on_larger_side").select(
        "path", "writes", endpoint.alias("one")
    )
    smaller_side = cold.filter(~col("on_larger_side")).select(
        "path", endpoint.alias("other")
    )
    pairs = skewed_join(
        larger_side, smaller_side, "path", sample_from=endpoints
    ).select(
        when(col("writes"), col("one")).otherwise(col("other")).alias("writer"),
        when(col("writes"), col("other")).otherwise(col("one")).alias("reader"),
    )
    shares_hot_path = coalesce(
        arrays_overlap("reader.read", "writer.written"), lit(False)
    )
    cold_only_pairs = pairs.filter(
        (col("reader.node") != col("writer.node")) & ~shares_hot_path
    )
    return cold_only_pairs.select(
        "reader.node", col("writer.node").alias("parent")
    ).distinct()


def _find_nearest_sources(endpoints: DataFrame, in_degrees: DataFrame) -> DataFrame:
    """Return (node, depth, source) using a shortest-path search over a graph whose vertices are sets of paths.

    Nodes that read the same paths have the same depth, so they share a vertex. Its distance is the minimum over
    those paths, and the paths its nodes write are one hop further.
    """

    def to_id(paths: Column, alias: str) -> Column:
        return unhex(sha2(to_json(paths), 256)).alias(alias)

    sources = in_degrees.filter(col("n_feeders") == 0)
    writes = endpoints.filter("writes")
    path = array("path")
    reads = (
        endpoints.filter(~col("writes"))
        .groupBy("node")
        .agg(_collect_paths(False).alias("read"))
    )
    non_sources = materialize(
        reads.join(sources, "node", "left_anti").select(
            "*", to_id(col("read"), "vertex")
        )
    )
    read_paths = non_sources.select(
        col("vertex").alias("target"), explode("read").alias("path")
    )
    out_edges = writes.join(non_sources, "node").select(
        to_id(path, "target"), col("vertex").alias("origin"), lit(1)
    )
    edges = read_paths.select(
        "target", to_id(path, "origin"), lit(0).alias("length")
    ).union(out_edges)
    starts = writes.join(sources, "node").select(
        to_id(path, "vertex"), route(lit(1), col("node")).alias("route")
    )
    reachable = skewed_join(
        non_sources, shortest_routes(edges, starts), "vertex"
    ).select("node", "route.*")
    return reachable.union(sources.select("node", lit(0), "node"))
