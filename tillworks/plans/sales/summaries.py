"""Sales report aggregations, computed without building the row-level report."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    grouping,
    inline,
    lit,
    row_number,
    struct,
    to_date,
    try_sum,
    when,
)

from tillworks.functions.amounts import (
    DEFAULT_THRESHOLD,
    DISCOUNT_THRESHOLD,
    DISCOUNT_FACTOR,
    apply_discount,
    meets_threshold,
    sum_if,
)
from tillworks.operators.joins import join_multiplicity, skewed_join
from tillworks.operators.keyed import top_k
from tillworks.operators.selection import filter_by_threshold
from tillworks.plans.sales.customers import current_customers
from tillworks.plans.sales.weights import weighted_count, weighted_sum, with_weights

AGE_BAND_YEARS = 10
# Amounts that overflow this type, such as infinity, have no cent precision as doubles either.
AMOUNT_DECIMAL_TYPE = "decimal(38,18)"
CANDIDATE_THRESHOLDS = (0, 10, 25, 50, 75, 100, 250, 500, 1000)


def compute_discount_cost_by_product(
    sales: DataFrame, customers: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute the report's discount cost per product and count rows discounted to below the discount threshold."""
    amount = col("monto")
    net_amount = apply_discount("monto")
    weight = col("weight")
    is_discounted = amount > DISCOUNT_THRESHOLD
    reported_sales = with_weights(
        filter_by_threshold(sales, "monto", threshold), customers
    ).filter(weight > 0)
    return reported_sales.groupBy("producto").agg(
        F.sum(weight).alias("n_rows"),
        weighted_count(is_discounted).alias("n_discounted"),
        weighted_count(is_discounted & (net_amount < DISCOUNT_THRESHOLD)).alias(
            "n_undercut"
        ),
        F.sum(amount * weight).alias("gross_monto"),
        F.sum(net_amount * weight).alias("net_monto"),
        weighted_sum(is_discounted, amount * (1 - DISCOUNT_FACTOR)).alias(
            "discount_monto"
        ),
    )


def compute_daily_counts(
    sales: DataFrame, customers: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute the joined and filtered row counts and the reported amount for each sale date with joined rows."""
    passes_threshold = meets_threshold("monto", threshold)
    joined = with_weights(sales, customers).filter(col("weight") > 0)
    return joined.groupBy(to_date("fecha").alias("sale_date")).agg(
        F.sum("weight").alias("filas_procesadas"),
        weighted_count(passes_threshold).alias("filas_filtradas"),
        weighted_sum(passes_threshold, col("monto")).alias("kept_monto"),
    )


def compute_threshold_sensitivity(
    sales: DataFrame,
    customers: DataFrame,
    thresholds: Sequence[float] = CANDIDATE_THRESHOLDS,
) -> DataFrame:
    """Compute the report's row count, distinct customers and total amount at each threshold in a single pass."""
    threshold_conditions = [
        meets_threshold("monto", threshold) for threshold in thresholds
    ]
    per_customer = sales.groupBy("cliente_id").agg(
        array(*map(count_if, threshold_conditions)).alias("counts"),
        array(
            *[sum_if(condition, "monto") for condition in threshold_conditions]
        ).alias("amounts"),
    )
    weight = col("n_matches")
    is_matched = weight > 0
    threshold_metrics = [
        struct(
            lit(float(threshold)).alias("umbral_monto"),
            sum_if(is_matched, col("counts")[i] * weight).alias("n_rows"),
            count(when(is_matched & (col("counts")[i] > 0), col("cliente_id"))).alias(
                "n_customers"
            ),
            sum_if(is_matched, col("amounts")[i] * weight).alias("total_monto"),
        )
        for i, threshold in enumerate(thresholds)
    ]
    totals = join_multiplicity(per_customer, customers, "cliente_id", "id").agg(
        array(*threshold_metrics).alias("outcomes")
    )
    return totals.select(inline("outcomes"))


def compute_customer_totals(
    sales: DataFrame, customers: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute sales totals for each current customer, including those with no sales."""
    passes_threshold = meets_threshold("monto", threshold)
    measures = {
        "n_sales": count("*"),
        "n_kept": count_if(passes_threshold),
        "kept_monto": sum_if(passes_threshold, "monto"),
        "net_monto": sum_if(passes_threshold, apply_discount("monto")),
    }
    totals = sales.groupBy(col("cliente_id").alias("id")).agg(
        *[measure.alias(name) for name, measure in measures.items()],
        F.max("fecha").alias("last_fecha")
    )
    customer_totals = current_customers(customers).join(totals, "id", "left")
    return customer_totals.withColumns(
        {name: coalesce(name, lit(0)) for name in measures}
    )


def summarize_by_product_and_age(
    sales: DataFrame, customers: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Aggregate the report by product and age band, with subtotals for each and a grand total.

    Sales are pre-aggregated by customer, or by customer and product, so a plain count gives the number of
    distinct customers. A customer with rows in several age bands is counted once in totals across bands.
    """
    filtered_sales = filter_by_threshold(sales, "monto", threshold)
    age_bands = _count_by_age_band(customers)

    def summarize(
        keys: list[str], grain_by_band: str, grain_across_bands: str
    ) -> DataFrame:
        per_customer = filtered_sales.groupBy(*keys, "cliente_id").agg(
            count("*").alias("n_sales"), F.sum("monto").alias("monto")
        )
        weighted = skewed_join(
            per_customer, age_bands, "cliente_id", match_nulls=True, sample_from=sales
        )
        band_totals = weighted.groupBy(*keys, "age_band").agg(
            F.sum(col("n_sales") * col("weight")).alias("n_rows"),
            count("cliente_id").alias("n_in_band"),
            count_if(col("cliente_id").isNotNull() & col("is_first_band")).alias(
                "n_in_first_band"
            ),
            F.sum(col("monto") * col("weight")).alias("total_monto"),
        )
        is_grouped_by_band = grouping("age_band") == 0
        return band_totals.groupingSets(
            [[*keys, "age_band"], keys], *keys, "age_band"
        ).agg(
            when(is_grouped_by_band, grain_by_band)
            .otherwise(grain_across_bands)
            .alias("grain"),
            F.sum("n_rows").alias("n_rows"),
            when(is_grouped_by_band, F.sum("n_in_band"))
            .otherwise(F.sum("n_in_first_band"))
            .alias("n_customers"),
            F.sum("total_monto").alias("total_monto"),
        )

    per_product = summarize(["producto"], "both", "product")
    overall = summarize([], "age", "total")
    all_grains = per_product.unionByName(overall, allowMissingColumns=True)
    return all_grains.select(
        "grain", "producto", "age_band", "n_rows", "n_customers", "total_monto"
    )


def _count_by_age_band(customers: DataFrame) -> DataFrame:
    """Count rows per customer id and age band, returning (cliente_id, age_band, weight, is_first_band)."""
    age = col("edad")
    age_band = when(age >= 0, age - age % AGE_BAND_YEARS).alias("age_band")
    band_counts = customers.groupBy(col("id").alias("cliente_id"), age_band).agg(
        count("*").alias("weight")
    )
    band_window = Window.partitionBy("cliente_id").orderBy("age_band")
    return band_counts.withColumn("is_first_band", row_number().over(band_window) == 1)


def get_top_customers_per_product(
    sales: DataFrame,
    customers: DataFrame,
    k: int = 10,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return the top ``k`` current customers per product, ranked by spend on sales that meet the threshold."""
    # Decimal sums are exact, so summation order cannot change how a total ending in half a cent is rounded.
    decimal_amount = col("monto").try_cast(AMOUNT_DECIMAL_TYPE)
    rounded_total = when(
        count(decimal_amount) == count("*"),
        F.round(try_sum(decimal_amount), 2).cast("double"),
    )
    total_amount = coalesce(rounded_total, F.sum("monto"))
    totals = (
        filter_by_threshold(sales, "monto", threshold)
        .filter(col("producto").isNotNull())
        .groupBy("producto", "cliente_id")
        .agg(count("*").alias("n_sales"), total_amount.alias("total_monto"))
    )
    customer_names = current_customers(customers).select(
        col("id").alias("cliente_id"), "nombre"
    )
    matched_totals = skewed_join(
        totals, customer_names, "cliente_id", sample_from=sales
    )
    top_customers = top_k(
        matched_totals, "producto", [desc("total_monto"), "cliente_id"], k
    )
    return top_customers.select(
        "producto",
        "place",
        col("cliente_id").alias("id"),
        "nombre",
        "n_sales",
        "total_monto",
    )
