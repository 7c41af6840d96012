"""Compute report totals without join fan-out by weighting each sale by its number of matching customer rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count

from tillworks.functions.amounts import sum_if
from tillworks.operators.joins import skewed_join


def with_weights(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Add ``weight``, the number of customer rows that match each sale in the report's join (0 if unmatched)."""
    weights = customers.groupBy(col("id").alias("cliente_id")).agg(
        count("*").alias("weight")
    )
    return skewed_join(sales, weights, "cliente_id", "left", match_nulls=True).fillna(
        {"weight": 0}
    )


def weighted_count(condition: Column) -> Column:
    """Return an aggregate expression that counts the joined rows matching ``condition``."""
    return sum_if(condition, "weight")


def weighted_sum(condition: Column, amount: Column) -> Column:
    """Return an aggregate expression that sums ``amount`` over the joined rows matching ``condition``."""
    return sum_if(condition, amount * col("weight"))
