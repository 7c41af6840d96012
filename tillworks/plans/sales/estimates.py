"""Sales statistics from mergeable summaries: distinct counts, percentiles and frequent items."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    instr,
    substr,
    substring_index,
    to_date,
)

from tillworks.functions.amounts import DEFAULT_THRESHOLD, is_finite
from tillworks.operators.selection import filter_by_threshold
from tillworks.operators.sketches import frequent_items, exact_percentiles

HLL_LOG_BUCKETS = 13


def daily_buyer_sketches(
    sales: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Build a HyperLogLog sketch (about 1% error) of buyers per product and day, for sales that meet the threshold."""
    qualifying = filter_by_threshold(sales, "monto", threshold).filter(
        col("cliente_id").isNotNull()
    )
    return qualifying.groupBy("producto", to_date("fecha").alias("sale_date")).agg(
        count("*").alias("n_sales"),
        hll_sketch_agg("cliente_id", HLL_LOG_BUCKETS).alias("buyers"),
    )


def buyers_per_product(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per product by merging any subset of the daily sketches."""
    return sketches.groupBy("producto").agg(
        F.sum("n_sales").alias("n_sales"),
        hll_sketch_estimate(hll_union_agg("buyers")).alias("approx_buyers"),
    )


def amount_quantiles(
    sales: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Compute percentiles of each product's finite amounts, to help tune the report threshold."""
    quantiles = exact_percentiles(
        sales.filter(is_finite("monto")), "producto", "monto", percentiles
    )
    return quantiles.toDF("producto", "pct", "n_sales", "approx_monto")


def get_frequent_purchases(sales: DataFrame, min_support: float = 0.0005) -> DataFrame:
    """Return the customer-product pairs that account for at least a ``min_support`` fraction of sales."""
    non_null_sales = sales.filter(
        col("cliente_id").isNotNull() & col("producto").isNotNull()
    )
    pairs = non_null_sales.select(
        concat_ws(":", "cliente_id", "producto").alias("pair")
    )
    return frequent_items(pairs, "pair", min_support).select(
        substring_index("pair", ":", 1).cast("long").alias("cliente_id"),
        substr("pair", instr("pair", ":") + 1).alias("producto"),
        col("estimate").alias("approx_sales"),
        "n_total",
    )
