"""Percentiles and frequent items computed from summaries that are far smaller than the input."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    get,
    inline,
    lit,
    percentile_approx,
    posexplode,
    spark_partition_id,
)

from tillworks.operators.joins import skewed_join
from tillworks.operators.ordered import OrderedGroups
from tillworks.scratch import materialize

QUANTILE_ACCURACY = 1_000
SKETCH_MERGE_GROUPS = 64
MAP_SLOTS_PER_ERROR = 3.5


def approx_percentiles(
    df: DataFrame, key: str, value_col: str, percents: Sequence[int]
) -> DataFrame:
    """Return (key, pct, n_values, estimate) per key and percentile.

    Each estimate is an input value with a rank error of at most 0.1%.
    """
    estimates = percentile_approx(
        value_col, [percent / 100 for percent in percents], QUANTILE_ACCURACY
    )
    summaries = df.groupBy(key).agg(
        count("*").alias("n_values"), estimates.alias("estimates")
    )
    exploded = summaries.select(
        key, "n_values", posexplode("estimates").alias("i", "estimate")
    )
    return exploded.select(
        key,
        get(lit(list(percents)), "i").cast("long").alias("pct"),
        "n_values",
        "estimate",
    )


def exact_percentiles(
    df: DataFrame, key: str, value_col: str, percents: Sequence[int]
) -> DataFrame:
    """Compute exact percentiles above 0 from value counts, with the same columns as ``approx_percentiles``.

    Where values repeat, as prices do, counting them is several times faster than building a sketch.
    """
    counts = materialize(df.groupBy(key, value_col).count())
    ranked = OrderedGroups(counts, key, value_col).scan(
        counts, sums={"n_below": col("count")}
    )
    group_sizes = counts.groupBy(key).agg(F.sum("count").alias("n_values"))
    candidates = skewed_join(
        ranked, group_sizes, key, match_nulls=True, sample_from=counts
    )
    candidates = candidates.withColumn("pct", explode(lit(list(percents))))
    scaled_rank = col("pct") * col("n_values")
    n_below = col("n_below")
    matched = candidates.filter(
        (100 * n_below < scaled_rank) & (scaled_rank <= 100 * (n_below + col("count")))
    )
    return matched.select(
        key, col("pct").cast("long"), "n_values", col(value_col).alias("estimate")
    )


def frequent_items(df: DataFrame, item_col: str, min_support: float) -> DataFrame:
    """Return (item, estimate, n_total) for every value that accounts for at least ``min_support`` of the rows.

    A Misra-Gries sketch per partition avoids shuffling all distinct values. An estimate never
    undercounts, and overcounts by less than ``min_support / 4`` of the total row count.
    """
    n_tracked = math.ceil(MAP_SLOTS_PER_ERROR * 4 / min_support)
    items = df.select(
        col(item_col).alias("item"),
        (spark_partition_id() % SKETCH_MERGE_GROUPS).alias("group"),
    )
    sketches = items.groupBy("group").agg(
        expr(f"approx_top_k_accumulate(item, {n_tracked})").alias("sketch"),
        count("*").alias("n_rows"),
    )
    # Group by a constant so that a partition without sketches yields no row: Spark cannot serialize an empty merge.
    merged = sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {n_tracked})").alias("sketch"),
        F.sum("n_rows").alias("n_total"),
    )
    top_items = merged.select(
        inline(expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / min_support)})")),
        "n_total",
    )
    frequent = top_items.filter(col("count") / col("n_total") >= min_support)
    return frequent.select(
        col("item").alias(item_col), col("count").alias("estimate"), "n_total"
    )
