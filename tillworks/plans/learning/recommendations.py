"""Recommend products that a customer has not bought, based on the purchases of similar customers.

Customers are assigned to clusters (the ``taste`` column) by a multinomial mixture fitted with hard
expectation-maximisation. Products are ranked once per cluster, and each customer gets the top-ranked
unpurchased products. Cost scales with the number of distinct purchases: there is no customer-product
cross join and no self-join of purchases.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_max,
    array_position,
    ceil,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    ln,
    log2,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from tillworks.functions.times import minus_days
from tillworks.operators.joins import skewed_join
from tillworks.operators.keyed import top_k
from tillworks.operators.ordered import OrderedGroups
from tillworks.scratch import materialize

HELD_OUT_DAYS = 28
N_CLUSTERS = 12
N_ITERATIONS = 4
SMOOTHING_SHARE = 0.05
PRIOR_CUSTOMERS = 50
RANKS_PER_BLOCK = 1_024
FIXED_POINT_SCALE = 10_000


def training_sales(sales: DataFrame, held_out_days: int = HELD_OUT_DAYS) -> DataFrame:
    """Return sales that have a customer, product and timestamp, excluding the last ``held_out_days`` days."""
    valid_sales = sales.filter(col("cliente_id").isNotNull() & (col("producto") != ""))
    return valid_sales.filter(
        col("fecha")
        < minus_days(valid_sales.agg(F.max("fecha")).scalar(), held_out_days)
    )


def recommend(sales: DataFrame, n: int = 5) -> DataFrame:
    """Return (cliente_id, place, producto) for the top ``n`` products each customer has not bought in ``sales``."""
    purchases = _aggregate_purchases(sales)
    n_customers = purchases.select("cliente_id").distinct().count()
    customers = _init_clusters(purchases, n_customers)
    for _ in range(N_ITERATIONS):
        customers = _reassign_clusters(purchases, customers)
    customers = materialize(customers)

    ranking = materialize(_rank_products(purchases, customers, n_customers))
    top_ranks = top_k(
        _top_unpurchased_ranks(purchases, customers, ranking, n),
        "cliente_id",
        ["rank"],
        n,
    )
    recommendations = skewed_join(materialize(top_ranks), ranking, ["taste", "rank"])
    return recommendations.select("cliente_id", "place", "producto")


def _aggregate_purchases(sales: DataFrame) -> DataFrame:
    """Return (cliente_id, producto, times, weight), sorted so that partial aggregation by customer reduces shuffle size."""
    purchase_counts = sales.groupBy("cliente_id", "producto").agg(
        count("*").alias("times")
    )
    weight = _to_fixed_point(log2(1 + col("times")))
    return materialize(
        purchase_counts.orderBy("cliente_id", "producto").withColumn("weight", weight)
    )


def _to_fixed_point(value: Column) -> Column:
    """Convert to fixed point. Integer sums are order-independent, which keeps recommendations deterministic."""
    return (value * FIXED_POINT_SCALE).cast("long")


def _init_clusters(purchases: DataFrame, n_customers: int) -> DataFrame:
    """Return initial (cliente_id, taste) assignments, grouping customers who repeatedly buy the same rare product."""
    product_idf = purchases.groupBy("producto").agg(
        ln((n_customers + 1) / count("*")).alias("rarity")
    )
    affinity = struct((col("times") - 1) * col("rarity"), "rarity", "producto")
    cluster = pmod(xxhash64(F.max(affinity)["producto"]), lit(N_CLUSTERS))
    return (
        skewed_join(purchases, product_idf, "producto")
        .groupBy("cliente_id")
        .agg(cluster.alias("taste"))
    )


def _reassign_clusters(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Assign each customer to their maximum-likelihood cluster and return (cliente_id, taste, n_bought)."""
    profiles = _product_profiles(purchases, customers, col("weight"))
    pseudocount = ceil(col("overall") * SMOOTHING_SHARE / N_CLUSTERS)
    smoothed = [col("by_taste")[cluster] + pseudocount for cluster in range(N_CLUSTERS)]
    totals = profiles.agg(*map(F.sum, smoothed)).first()
    log_probs = array(
        *[
            _to_fixed_point(ln(weight / total))
            for weight, total in zip(smoothed, totals)
        ]
    )
    log_likelihoods = array(
        *[
            F.sum(col("weight") * col("log_shares")[cluster])
            for cluster in range(N_CLUSTERS)
        ]
    )
    return (
        skewed_join(
            purchases,
            profiles.select("producto", log_probs.alias("log_shares")),
            "producto",
        )
        .groupBy("cliente_id")
        .agg(log_likelihoods.alias("fits"), count("*").alias("n_bought"))
        .select(
            "cliente_id",
            (array_position("fits", array_max("fits")) - 1).alias("taste"),
            "n_bought",
        )
    )


def _product_profiles(
    purchases: DataFrame, customers: DataFrame, weight: Column
) -> DataFrame:
    """Sum each product's purchase weights in total (``overall``) and per cluster (``by_taste``)."""
    cluster_weights = skewed_join(purchases, customers, "cliente_id").groupBy(
        "producto", "taste"
    )
    cluster_weights = cluster_weights.agg(F.sum(weight).alias("mass"))
    by_cluster = [
        F.sum(when(col("taste") == cluster, col("mass")).otherwise(0))
        for cluster in range(N_CLUSTERS)
    ]
    profiles = cluster_weights.groupBy("producto").agg(
        F.sum("mass").alias("overall"), array(*by_cluster).alias("by_taste")
    )
    return materialize(profiles)


def _rank_products(
    purchases: DataFrame, customers: DataFrame, n_customers: int
) -> DataFrame:
    """Return (taste, rank, producto), ranked by buyers per cluster. A global popularity prior smooths small clusters."""
    buyer_counts = _product_profiles(purchases, customers, lit(1))
    scores = buyer_counts.select(
        "producto", "overall", posexplode("by_taste").alias("taste", "n_buyers")
    )
    score = col("n_buyers") + PRIOR_CUSTOMERS * col("overall") / max(n_customers, 1)
    scores = scores.select(
        col("taste").cast("long"), (-score).alias("demerit"), "producto"
    )
    return (
        OrderedGroups(scores, "taste", ["demerit", "producto"])
        .numbered(scores, "rank")
        .drop("demerit")
    )


def _top_unpurchased_ranks(
    purchases: DataFrame, customers: DataFrame, ranking: DataFrame, n: int
) -> DataFrame:
    """Return (cliente_id, taste, rank) for each customer's top ``n`` unpurchased products in each block of ranks.

    Ranks beyond the purchase count plus ``n`` can never be recommended. Blocks bound the size of the collected arrays.
    """
    rank = col("rank")
    max_rank = col("n_bought") + n
    with_cluster = skewed_join(purchases, customers, "cliente_id")
    ranked_purchases = skewed_join(with_cluster, ranking, ["taste", "producto"]).filter(
        rank <= max_rank
    )
    purchased_ranks = ranked_purchases.select(
        "cliente_id",
        "taste",
        (rank - (rank - 1) % RANKS_PER_BLOCK).alias("start"),
        "rank",
    )
    block_starts = explode(sequence(lit(1), max_rank, lit(RANKS_PER_BLOCK))).alias(
        "start"
    )
    blocks = (
        purchased_ranks.unionByName(
            customers.select("cliente_id", "taste", block_starts),
            allowMissingColumns=True,
        )
        .groupBy("cliente_id", "taste", "start")
        .agg(collect_list("rank").alias("taken"))
    )
    n_candidates = least(size("taken") + n, lit(RANKS_PER_BLOCK))
    unpurchased_ranks = array_except(
        sequence("start", col("start") + n_candidates - 1), "taken"
    )
    return blocks.select(
        "cliente_id", "taste", explode(F.slice(unpurchased_ranks, 1, n)).alias("rank")
    )
