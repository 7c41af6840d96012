"""Filters by amount and by name."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, lit

from tillworks.functions.amounts import DEFAULT_THRESHOLD, meets_threshold, sum_if
from tillworks.functions.columns import ColumnOrName
from tillworks.functions.names import Selectors, fold_case


def filter_by_threshold(
    df: DataFrame, col: ColumnOrName, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Keep the rows whose amount is at or above the threshold. Null and NaN amounts are dropped."""
    return df.filter(meets_threshold(col, threshold))


def run_counts(
    joined: DataFrame, predicate: Column, weight: Column | None = None
) -> DataFrame:
    """Return one row counting all rows (``filas_procesadas``) and those matching ``predicate`` (``filas_filtradas``).

    If ``weight`` is given, each row counts that many times, so a join's output can be counted without running it.
    """
    row_weight = lit(1) if weight is None else weight
    n_total = sum_if(lit(True), row_weight)
    n_matched = sum_if(predicate, row_weight)
    return joined.agg(
        n_total.alias("filas_procesadas"), n_matched.alias("filas_filtradas")
    )


def distinct_names(df: DataFrame, col: str) -> DataFrame:
    """Return the distinct values of a column that are neither null nor empty."""
    return df.filter(F.col(col) != "").select(col).distinct()


def semi_join_names(
    df: DataFrame, allowlist: DataFrame, col: str, ignore_case: bool = True
) -> DataFrame:
    """Keep the rows whose name occurs in the same column of ``allowlist``, without duplicating them."""
    normalized = distinct_names(
        allowlist.select(fold_case(col, ignore_case).alias("_allowed")), "_allowed"
    )
    return df.join(
        normalized, fold_case(col, ignore_case) == F.col("_allowed"), "left_semi"
    )


def select_by_name(
    df: DataFrame,
    col: str,
    selectors: Selectors,
    allowlist: DataFrame | None = None,
    on_no_match: str = "all",
) -> DataFrame:
    """Keep the rows that match any selector and, if ``allowlist`` is given, occur in it.

    If no selector matches any row of ``df``, ``on_no_match="all"`` ignores the selectors, so a
    mistyped name selects everything. ``"none"`` selects nothing in that case, and saves a scan.
    """
    if on_no_match not in ("all", "none"):
        raise ValueError(f"on_no_match must be 'all' or 'none', not {on_no_match!r}")
    if predicates := selectors.predicates(col):
        matches = reduce(or_, predicates.values())
        if on_no_match == "all":
            matches |= df.agg(count_if(matches)).scalar() == 0
        df = df.filter(matches)
    return (
        df
        if allowlist is None
        else semi_join_names(df, allowlist, col, selectors.ignore_case)
    )
