"""Data quality audits for duplicate and late-arriving sales, and rows the report join silently drops or fans out."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_diff,
    lit,
    to_date,
    when,
)

from tillworks.functions.amounts import DEFAULT_THRESHOLD, meets_threshold, sum_if
from tillworks.operators.selection import filter_by_threshold
from tillworks.plans.sales.editions import SALE_KEY
from tillworks.plans.sales.weights import with_weights


def reconcile_sales(
    sales: DataFrame, customers: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Count sales and their joined rows by day and by reason for inclusion in or exclusion from the report."""
    reason = (
        when(col("weight") == 0, "no_customer")
        .when(meets_threshold("monto", threshold), "reported")
        .when(col("monto") < threshold, "below_threshold")
        .otherwise("no_amount")
    )
    return (
        with_weights(sales, customers)
        .groupBy(to_date("fecha").alias("sale_date"), reason.alias("reason"))
        .agg(count("*").alias("n_sales"), F.sum("weight").alias("n_pairs"))
    )


def orphan_sales(
    sales: DataFrame, customers: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return buyers missing from the customer table, with totals of the sales the report drops as a result."""
    is_qualifying = meets_threshold("monto", threshold)
    buyer_totals = sales.groupBy("cliente_id").agg(
        count("*").alias("n_sales"),
        count_if(is_qualifying).alias("n_lost"),
        sum_if(is_qualifying, "monto").alias("lost_monto"),
        F.min("fecha").alias("first_fecha"),
        F.max("fecha").alias("last_fecha"),
    )
    return buyer_totals.join(
        customers.select("id").distinct(),
        col("cliente_id").eqNullSafe(col("id")),
        "left_anti",
    )


def duplicate_customer_ids(
    sales: DataFrame, customers: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return duplicate customer ids, with the extra rows and amount each adds to the report through join fan-out."""
    versions = customers.groupBy("id", "nombre", "edad").count()
    id_counts = versions.groupBy("id").agg(
        F.sum("count").alias("n_rows"), count("*").alias("n_versions")
    )
    totals = filter_by_threshold(sales, "monto", threshold).groupBy("cliente_id")
    totals = totals.agg(count("*").alias("n_kept"), F.sum("monto").alias("kept_monto"))
    joined = id_counts.filter(col("n_rows") > 1).join(
        totals, col("id").eqNullSafe(col("cliente_id")), "left"
    )
    n_kept = coalesce("n_kept", lit(0))
    n_duplicates = col("n_rows") - 1
    return joined.select(
        "id",
        "n_rows",
        "n_versions",
        n_kept.alias("n_kept"),
        (n_kept * n_duplicates).alias("extra_rows"),
        (coalesce("kept_monto", lit(0)) * n_duplicates).alias("extra_monto"),
    )


def delivery_duplicates(sales: DataFrame) -> DataFrame:
    """Count each batch's new sales, sales resent from an earlier batch or position, and same-position duplicates."""
    batch_sizes = sales.groupBy("lote").agg(
        count("*").alias("n_rows"), count_distinct("pos").alias("n_places")
    )
    first_batches = sales.groupBy(*SALE_KEY).agg(F.min("lote").alias("lote"))
    new_counts = first_batches.groupBy("lote").agg(count("*").alias("n_new"))
    counts = batch_sizes.join(new_counts, "lote", "left").fillna({"n_new": 0})
    return counts.select(
        "lote",
        "n_rows",
        "n_new",
        (col("n_places") - col("n_new")).alias("n_resent"),
        (col("n_rows") - col("n_places")).alias("n_doubled"),
    )


def late_arriving_sales(
    sales: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Aggregate sales by their lag in days behind the latest sale in their batch (null for undated sales).

    This shows how long a day's report stays incomplete, and how much of its amount arrives late.
    """
    daily_totals = sales.groupBy("lote", to_date("fecha").alias("sale_date")).agg(
        count("*").alias("n_sales"),
        sum_if(meets_threshold("monto", threshold), "monto").alias("kept_monto"),
    )
    days_late = date_diff(
        F.max("sale_date").over(Window.partitionBy("lote")), "sale_date"
    )
    return (
        daily_totals.withColumn("days_late", days_late.cast("long"))
        .groupBy("days_late")
        .agg(
            count("*").alias("n_deliveries"),
            F.sum("n_sales").alias("n_sales"),
            F.sum("kept_monto").alias("kept_monto"),
        )
    )
