"""Queries over many overlapping ranges that avoid a self-join or a range join against individual rows."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    create_map,
    desc,
    explode,
    expr,
    lit,
    sequence,
    shiftleft,
    when,
)

from tillworks.operators.joins import skewed_join
from tillworks.operators.keyed import top_k
from tillworks.operators.ordered import OrderedGroups
from tillworks.scratch import run_in_parallel, materialize

BITS_PER_LEVEL = 4


def overlap_timeline(
    ranges: DataFrame,
    key: str,
    start: str,
    stop: str,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Return one row per key and boundary, ``since``, at which one of its ranges [start, stop) begins or ends.

    ``n_started`` ranges begin there, and ``n_open`` stay open ``until`` the next boundary. This is a running
    sum over starts (+1) and stops (-1). Empty ranges are excluded. ``sample_from`` is a DataFrame with the
    same keys and starts that is cheaper to sample.
    """
    deltas = explode(create_map(start, lit(1), stop, lit(-1))).alias("since", "step")
    boundaries = (
        ranges.filter(col(start) < col(stop))
        .select(key, deltas)
        .groupBy(key, "since")
        .agg(
            F.sum("step").alias("change"), count_if(col("step") > 0).alias("n_started")
        )
    )
    starts = (ranges if sample_from is None else sample_from).withColumnRenamed(
        start, "since"
    )
    scanned = OrderedGroups(starts, key, "since").scan(
        boundaries, sums={"n_before": col("change")}, following={"until": col("since")}
    )
    return scanned.select(
        key,
        "since",
        "until",
        "n_started",
        (col("n_before") + col("change")).alias("n_open"),
    )


def top_k_in_ranges(
    points: DataFrame,
    ranges: DataFrame,
    key: str,
    rank_by: str,
    range_id: str,
    k: int,
    max_width: int,
) -> DataFrame:
    """Return the top ``k`` points by ``rank_by`` within each range, matched on ``key``.

    A point has an integer ``at`` and a ``rank_by`` unique within its key. A range has the inclusive bounds
    ``low`` and ``high``. ``max_width`` is the expected maximum range width; wider ranges work but cost more.

    The axis is divided into nested bins, as in a segment tree. Each bin keeps its own top ``k``, and a
    range is the exact union of a few bins per level, however many points and other ranges it overlaps.
    A bin is identified by ``bits``, the log2 of its width, and ``cell``, its index within that level.
    """
    bin_keys = [key, "bits", "cell"]
    order_by = [desc(rank_by)]
    points = materialize(
        top_k(points, [key, "at"], order_by, k, "_place").drop("_place")
    )
    top_per_bin = top_k(
        _assign_bins(points, max_width).select(*bin_keys, rank_by),
        bin_keys,
        order_by,
        k,
    ).drop("place")
    candidates = _join_ranges_to_bins(
        top_per_bin, ranges, key, range_id, max_width
    ).select(range_id, key, rank_by)
    top_per_range = top_k(candidates, range_id, order_by, k).drop("place")
    return skewed_join(materialize(top_per_range), points, [key, rank_by])


def aggregate_in_ranges(
    points: DataFrame,
    ranges: DataFrame,
    key: str,
    range_id: str,
    agg_funcs: Mapping[str, Callable],
    max_width: int,
) -> DataFrame:
    """Aggregate the points in each range that contains any, using the same bins as ``top_k_in_ranges``.

    ``agg_funcs`` maps each column to an aggregate that can merge its own partial results, such as sum, min or max.
    """
    aggregates = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    bins = _assign_bins(points, max_width).groupBy(key, "bits", "cell").agg(*aggregates)
    return (
        _join_ranges_to_bins(bins, ranges, key, range_id, max_width)
        .groupBy(range_id)
        .agg(*aggregates)
    )


def _levels(max_width: int) -> list[int]:
    return [
        level * BITS_PER_LEVEL
        for level in range(max(1, max_width.bit_length() // BITS_PER_LEVEL))
    ]


def _assign_bins(points: DataFrame, max_width: int) -> DataFrame:
    """Explode each point into one row per level, with its bin at that level."""
    exploded = points.withColumn("bits", explode(lit(_levels(max_width))))
    return exploded.withColumn("cell", expr("shiftright(at, bits)"))


def _join_ranges_to_bins(
    bins: DataFrame, ranges: DataFrame, key: str, range_id: str, max_width: int
) -> DataFrame:
    """Join each range to the rows of the bins that cover it."""
    levels = _levels(max_width)
    bin_keys = [key, "bits", "cell"]
    exploded = ranges.withColumn("bits", explode(lit(levels))).withColumn(
        "cell", explode(_covering_bins(levels[-1]))
    )
    # Materialize both sides first: Spark's size estimate ignores the explode, so it would broadcast too much.
    range_bins, point_bins = run_in_parallel(
        bins.sparkSession,
        lambda: materialize(exploded.select(range_id, *bin_keys)),
        lambda: materialize(bins),
    )
    return skewed_join(range_bins, point_bins, bin_keys)


def _covering_bins(top_bits: int) -> Column:
    """Return the bins of a level that lie inside [low, high] and whose parent does not."""
    start, stop = _inner_bin_bounds("bits")
    parent_start, parent_stop = (
        shiftleft(bound, BITS_PER_LEVEL)
        for bound in _inner_bin_bounds(f"bits + {BITS_PER_LEVEL}")
    )
    has_parents = (col("bits") < top_bits) & (parent_start < parent_stop)
    boundary_bins = concat(
        _bin_sequence(start, parent_start), _bin_sequence(parent_stop, stop)
    )
    return when(has_parents, boundary_bins).otherwise(_bin_sequence(start, stop))


def _inner_bin_bounds(bits: str) -> tuple[Column, Column]:
    """Return the first bin that begins at or after ``low``, and the first that ends after ``high``."""
    return expr(f"shiftright(low - 1, {bits}) + 1"), expr(
        f"shiftright(high + 1, {bits})"
    )


def _bin_sequence(start: Column, stop: Column) -> Column:
    return when(start < stop, sequence(start, stop - 1)).otherwise(array())
