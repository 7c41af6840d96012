"""Business rules for sale amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnan, lit, when

from tillworks.functions.columns import ColumnOrName, as_column

# Sales of 50 or more are reported, and amounts above 100 get a 10% discount.
DEFAULT_THRESHOLD = 50
DISCOUNT_THRESHOLD = 100
DISCOUNT_FACTOR = 0.9


def meets_threshold(col: ColumnOrName, threshold: float = DEFAULT_THRESHOLD) -> Column:
    """Check whether the amount is at least ``threshold``, excluding NaN, which Spark orders above every number."""
    amount = as_column(col)
    return (amount >= lit(threshold)) & ~isnan(amount)


def is_finite(col: ColumnOrName) -> Column:
    """Check whether the amount is neither NaN nor infinite. Null input returns null."""
    amount = as_column(col)
    return (amount > float("-inf")) & (amount < float("inf"))


def apply_discount(
    col: ColumnOrName,
    threshold: float = DISCOUNT_THRESHOLD,
    factor: float = DISCOUNT_FACTOR,
) -> Column:
    """Multiply amounts strictly above ``threshold`` by ``factor`` without rounding. Null and NaN are unchanged."""
    amount = as_column(col)
    return when(amount > threshold, amount * factor).otherwise(amount)


def sum_if(condition: Column, col: ColumnOrName) -> Column:
    """Sum ``col`` over the rows matching ``condition``, returning 0 if there are none."""
    return coalesce(F.sum(when(condition, as_column(col))), lit(0))
