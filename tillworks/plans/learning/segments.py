"""Segment customers by purchase frequency, average amount and share of sales that meet the threshold."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, lit, ln, stddev_pop

from tillworks.functions.amounts import DEFAULT_THRESHOLD, is_finite, meets_threshold
from tillworks.scratch import materialize

N_SEGMENTS = 5
MAX_ITERATIONS = 40
CENTRE_TOLERANCE = 0.01
CONSTANT_FEATURE_TOLERANCE = 1e-9


def customer_segments(
    sales: DataFrame, k: int = N_SEGMENTS, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute per-customer features from sales with a positive amount, and assign a k-means ``segment``."""
    valid_sales = sales.filter(
        col("cliente_id").isNotNull() & is_finite("monto") & (col("monto") > 0)
    )
    customer_stats = materialize(
        valid_sales.groupBy("cliente_id").agg(
            count("*").alias("n_sales"),
            avg("monto").alias("mean_monto"),
            avg(meets_threshold("monto", threshold).cast("double")).alias("kept_share"),
        )
    )
    features = [ln("n_sales"), ln("mean_monto"), col("kept_share")]
    moments = customer_stats.agg(
        *[array(avg(feature), stddev_pop(feature)) for feature in features]
    ).first()
    standardised = [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(features, moments)
        if (stddev or 0) > CONSTANT_FEATURE_TOLERANCE
    ]
    if not standardised:
        return customer_stats.withColumn("segment", lit(0).cast("long"))

    with_features = customer_stats.withColumn(
        "features", array_to_vector(array(*standardised))
    )
    model = KMeans(k=k, maxIter=MAX_ITERATIONS, tol=CENTRE_TOLERANCE, seed=0).fit(
        with_features
    )
    return model.transform(with_features).select(
        *customer_stats.columns, col("prediction").cast("long").alias("segment")
    )
