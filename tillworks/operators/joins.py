"""Equi-joins that handle skewed join keys.

Neither side is assumed to be small. Spark broadcasts one only after checking its size, and otherwise
shuffles both. Tables that are joined repeatedly can be bucketed by the join key instead: see ``colocate``.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    element_at,
    explode,
    expr,
    isnan,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import DataType, DoubleType, IntegralType, LongType, NumericType

from tillworks.functions.columns import ColumnNames, as_list, verbatim
from tillworks.operators.skew import find_hot_keys, key_hash
from tillworks.scratch import run_in_parallel, materialize_bucketed
from tillworks.sizes import estimate_size_bytes, estimate_num_tasks, will_be_broadcast

SALTABLE_JOINS = ("inner", "left", "left_semi", "left_anti")
# Column added by ``colocate``: a struct of the join key and its salts. Struct equality is null-safe per field.
BUCKET_KEY = "_bucket_key"
BUCKET_BYTES = 128 << 20
# A hash table cannot spill, so larger buckets of the right table use a sort-merge join.
HASHED_BUCKET_BYTES = 32 << 20


def skewed_join(
    left: DataFrame,
    right: DataFrame,
    on: ColumnNames,
    how: str = "inner",
    match_nulls: bool = False,
    sample_from: DataFrame | None = None,
    both_sides: bool = False,
) -> DataFrame:
    """Join on columns of the same name and type, salting the hot keys of ``left`` to spread them across tasks.

    The salt is derived from the input partition ID, so it also separates exact duplicates and is stable
    across task retries. Only ``right`` rows with a hot key are replicated. Hot key detection is skipped
    if Spark will broadcast ``right``, since there is no shuffle, and when joining on ``BUCKET_KEY``,
    which is already salted.

    ``how`` must be one of ``SALTABLE_JOINS``. ``sample_from`` is a cheaper table to sample, with the same hot
    keys as ``left``. ``both_sides`` also salts the hot keys of ``right`` and requires an inner join.
    """
    if how not in SALTABLE_JOINS or (both_sides and how != "inner"):
        raise ValueError(f"This salted join cannot be of type {how!r}")
    keys, salt_cols = as_list(on), []
    _require_same_types(left, right, keys)
    if BUCKET_KEY not in keys and not will_be_broadcast(right):
        left, right, salt_cols = _salt_hot_keys(
            left, right, keys, sample_from, both_sides
        )

    right_aliases = {name: f"_lookup_{name}" for name in keys + salt_cols}
    conditions = [
        (
            col(name).eqNullSafe(col(alias))
            if match_nulls and name in keys
            else col(name) == col(alias)
        )
        for name, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *salt_cols, *right_aliases.values()
    )


def _require_same_types(left: DataFrame, right: DataFrame, keys: list[str]) -> None:
    """Raise if the join key types differ, since equal values would hash differently and get different salt counts."""
    for key in keys:
        left_type, right_type = (
            df.schema[key].dataType.simpleString() for df in (left, right)
        )
        if left_type != right_type:
            raise TypeError(
                f"The key {key} is a {left_type} on one side and a {right_type} on the other"
            )


def _salt_hot_keys(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    sample_from: DataFrame | None = None,
    both_sides: bool = False,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt any hot keys and return both DataFrames along with the names of the added salt columns."""
    left_hot_keys = find_hot_keys(left if sample_from is None else sample_from, keys)
    right_hot_keys = find_hot_keys(right, keys) if both_sides else {}
    salt_cols = []
    if left_hot_keys:
        left, right = _add_salt(left, right, _salt_count(keys, left_hot_keys), "_salt")
        salt_cols.append("_salt")
    if right_hot_keys:
        right, left = _add_salt(
            right, left, _salt_count(keys, right_hot_keys), "_second_salt"
        )
        salt_cols.append("_second_salt")
    return left, right, salt_cols


def _add_salt(
    skewed: DataFrame, other: DataFrame, n_salts: Column, salt_col: str
) -> tuple[DataFrame, DataFrame]:
    """Assign one salt to each row of ``skewed`` and replicate each row of ``other`` for every salt of its key."""
    all_salts = explode(sequence(lit(0), n_salts - 1))
    return skewed.withColumn(
        salt_col, spark_partition_id() % n_salts
    ), other.withColumn(salt_col, all_salts)


def _salt_count(keys: list[str], hot_keys: dict[int, int]) -> Column:
    """Return each row's salt count: one per slice for a hot key, otherwise 1. Only hot keys incur the map lookup."""
    counts_by_hash = expr(
        f"map({', '.join(f'{hashed}L, {n_slices}' for hashed, n_slices in hot_keys.items())})"
    )
    return when(
        key_hash(keys).isin(list(hot_keys)), element_at(counts_by_hash, key_hash(keys))
    ).otherwise(1)


def colocate(
    left: DataFrame, right: DataFrame, left_on: str, right_on: str
) -> list[DataFrame]:
    """Bucket two tables by join key so that ``inner_join`` and ``join_multiplicity`` can run without a shuffle.

    Compressed columnar storage is much smaller than shuffled rows or a materialized join result. Both tables gain
    ``BUCKET_KEY``. Rows matching a hot key are replicated, so the results are only valid for joining on these keys.
    """
    spark = left.sparkSession
    key_type = common_key_type(left, right, left_on, right_on)
    n_buckets_by_size = math.ceil(
        (estimate_size_bytes(left) + estimate_size_bytes(right)) / BUCKET_BYTES
    )
    n_buckets = min(
        max(n_buckets_by_size, spark.sparkContext.defaultParallelism),
        estimate_num_tasks(left),
    )
    strategy = (
        "shuffle_hash"
        if estimate_size_bytes(right) <= n_buckets * HASHED_BUCKET_BYTES
        else "merge"
    )

    def add_key(df: DataFrame, on: str) -> DataFrame:
        key = _normalize_join_key(verbatim(on), key_type)
        # Spark ignores bucketing on floating-point keys, so cast to string. Adding zero normalizes -0.0 to 0.0.
        return df.select(
            "*",
            ((key + 0.0).cast("string") if key_type == DoubleType() else key).alias(
                "_key"
            ),
        )

    lhs, rhs, salt_cols = _salt_hot_keys(
        add_key(left, left_on), add_key(right, right_on), ["_key"], both_sides=True
    )

    def save_buckets(df: DataFrame, on: str) -> DataFrame:
        keyed_df = df.withColumn(BUCKET_KEY, struct("_key", *salt_cols)).drop(
            "_key", *salt_cols
        )
        if df.schema[on].dataType != df.schema["_key"].dataType:
            return materialize_bucketed(keyed_df, BUCKET_KEY, n_buckets)
        # The key's type is unchanged, so restore it from the bucket key instead of storing it twice.
        bucketed_df = materialize_bucketed(keyed_df.drop(on), BUCKET_KEY, n_buckets)
        return bucketed_df.withColumn(on, col(BUCKET_KEY)["_key"]).select(
            *map(verbatim, keyed_df.columns)
        )

    return run_in_parallel(
        spark,
        lambda: save_buckets(lhs, left_on),
        lambda: save_buckets(rhs, right_on).hint(strategy),
    )


def bucket_columns(df: DataFrame) -> list[str]:
    """Return the grouping columns needed to preserve bucketing from ``colocate``, or an empty list for other tables."""
    return [BUCKET_KEY] if BUCKET_KEY in df.columns else []


def inner_join(
    left: DataFrame,
    right: DataFrame,
    left_on: str,
    right_on: str,
    match_nulls: bool = True,
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Inner join two DataFrames, returning the left columns followed by the right columns.

    Null and NaN keys match each other unless ``match_nulls`` is false. Overlapping column names get ``suffixes``,
    except a join key with the same name on both sides, which is kept once. Joining numeric to string keys raises.
    """
    key_type = common_key_type(left, right, left_on, right_on)
    right_cols = [name for name in right.columns if not name == left_on == right_on]
    overlap = {name.lower() for name in left.columns} & {
        name.lower() for name in right_cols if name != BUCKET_KEY
    }

    def project(
        df: DataFrame, key: str, col_names: list[str], suffix: str
    ) -> DataFrame:
        columns = [
            verbatim(name).alias(name + suffix if name.lower() in overlap else name)
            for name in col_names
        ]
        return df.select(
            *columns, _normalize_join_key(verbatim(key), key_type).alias("_key")
        )

    lhs = project(left, left_on, left.columns, suffixes[0])
    rhs = project(right, right_on, right_cols, suffixes[1])
    if bucket_columns(left):
        filtered_lhs = lhs if match_nulls else lhs.filter(col("_key").isNotNull())
        return skewed_join(filtered_lhs, rhs, BUCKET_KEY).drop("_key", BUCKET_KEY)
    return skewed_join(lhs, rhs, "_key", match_nulls=match_nulls, both_sides=True).drop(
        "_key"
    )


def require_columns(df: DataFrame, *names: str) -> None:
    """Raise ``ValueError`` if ``df`` is missing any of the named columns."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(f"Missing {missing} among the columns {df.columns}")


def common_key_type(
    left: DataFrame, right: DataFrame, left_on: str, right_on: str
) -> DataType:
    """Return the type used to compare two join keys. Raises on incompatible types rather than casting implicitly."""
    require_columns(left, left_on)
    require_columns(right, right_on)
    types = left.schema[left_on].dataType, right.schema[right_on].dataType
    if all(isinstance(dtype, IntegralType) for dtype in types):
        return LongType()
    if types[0] == types[1] and types[0].typeName() != "float":
        return types[0]
    if all(isinstance(dtype, NumericType) for dtype in types):
        return DoubleType()
    raise TypeError(
        f"Cannot join {left_on} ({types[0].simpleString()}) to {right_on} ({types[1].simpleString()})"
    )


def _normalize_join_key(key: Column, key_type: DataType) -> Column:
    key = key.cast(key_type)
    return when(~isnan(key), key) if key_type == DoubleType() else key


def join_multiplicity(
    left: DataFrame,
    right: DataFrame,
    left_on: str,
    right_on: str,
    count_col: str = "n_matches",
) -> DataFrame:
    """Add the number of right rows that ``inner_join`` would match to each left row, without expanding the join.

    ``left`` is expected to be aggregated already, so that it has no hot keys.
    """
    key_type = common_key_type(left, right, left_on, right_on)
    if bucket_columns(right):
        key = col(BUCKET_KEY)
        condition = col(BUCKET_KEY) == col("_key")
    else:
        key = _normalize_join_key(verbatim(right_on), key_type)
        condition = _normalize_join_key(verbatim(left_on), key_type).eqNullSafe(
            col("_key")
        )
    counts = right.groupBy(key.alias("_key")).agg(count("*").alias(count_col))
    joined = left.join(counts, condition, "left")
    return joined.withColumn(count_col, coalesce(count_col, lit(0))).drop("_key")
