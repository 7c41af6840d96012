"""Per-key operators such as deduplication, top-k and upsert. Rows are reduced per key before the shuffle."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    conv,
    lit,
    max_by,
    md5,
    row_number,
    struct,
    substring,
    when,
)

from tillworks.functions.columns import ColumnOrName, ColumnNames, as_list
from tillworks.scratch import materialize

CREATE, RESET, KEEP = "create", "reset", "keep"


def latest_by_key(df: DataFrame, key: ColumnNames, order_by: ColumnNames) -> DataFrame:
    """Return the row with the greatest ``order_by`` for each key. Nulls sort lowest; strings compare by code point."""
    keys, order_cols = as_list(key), as_list(order_by)
    value_cols = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        max_by(struct(*value_cols), struct(*order_cols)).alias("_latest")
    )
    return latest.select(
        *[
            name if name in keys else col("_latest")[name].alias(name)
            for name in df.columns
        ]
    )


def top_k(
    df: DataFrame,
    key: ColumnNames,
    order_by: Sequence[ColumnOrName],
    k: int,
    rank: str = "place",
) -> DataFrame:
    """Return the first ``k`` rows per key, numbered from 1 in the ``rank`` column.

    Spark applies the limit within each input partition first, so a hot key shuffles at most ``k`` rows per partition.
    """
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        raise ValueError(
            f"Raise spark.sql.optimizer.windowGroupLimitThreshold to {k} for this many rows per key"
        )
    ranked = df.withColumn(
        rank, row_number().over(Window.partitionBy(*as_list(key)).orderBy(*order_by))
    )
    return ranked.filter(col(rank) <= k).withColumn(rank, col(rank).cast("long"))


def preview(
    df: DataFrame, order_by: ColumnNames, n: int = 400, rank: str = "row_no"
) -> DataFrame:
    """Return the first ``n`` rows, numbered in the ``rank`` column. ``truncated`` is true if rows were omitted."""
    order_cols = as_list(order_by)
    head = df.orderBy(*order_cols).limit(n + 1)
    window = Window.orderBy(*order_cols)
    n_rows = F.count("*").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    ranked = head.withColumns(
        {rank: row_number().over(window).cast("long"), "truncated": n_rows > n}
    )
    return ranked.filter(col(rank) <= n)


def upsert_rows(target: DataFrame, source: DataFrame, key: ColumnNames) -> DataFrame:
    """Upsert ``source`` into ``target``, replacing whole rows. If ``source`` is small, ``target`` is not shuffled."""
    return target.join(source, as_list(key), "left_anti").unionByName(
        source.select(target.columns)
    )


def upsert(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Upsert ``source`` into ``target`` and record each row's outcome in ``action``. No rows are deleted.

    Both tables must have one row per key. Source values overwrite target values, even when null.
    Columns that exist only in the target are preserved.
    """
    target_rows = target.select(key, struct(*target.columns).alias("_old"))
    source_rows = source.select(key, struct(*source.columns).alias("_new"))

    def merge(name: str) -> Column:
        if name not in source.columns:
            return col("_old")[name]
        target_value = col("_old")[name] if name in target.columns else None
        return when(col("_new").isNull(), target_value).otherwise(col("_new")[name])

    cols = [
        name for name in dict.fromkeys(target.columns + source.columns) if name != key
    ]
    action = (
        when(col("_new").isNull(), KEEP)
        .when(col("_old").isNull(), CREATE)
        .otherwise(RESET)
    )
    return target_rows.join(source_rows, key, "full").select(
        key, *[merge(c).alias(c) for c in cols], action.alias("action")
    )


def upsert_by_name(
    target: DataFrame,
    source: DataFrame,
    key: str,
    id_col: str,
    order_by: ColumnNames,
    reserved_ids: DataFrame | None = None,
) -> DataFrame:
    """Upsert documents into a catalog that has one row and one ID per name.

    Source rows are deduplicated by name, keeping the latest by ``order_by``. Existing names keep their IDs.
    New names get an ID that is not in the target or in ``reserved_ids``.
    """
    merged = materialize(
        upsert(target, latest_by_key(source, key, order_by).drop(id_col), key)
    )
    is_new = col("action") == CREATE
    existing = merged.filter(~is_new)
    used_ids = (
        existing.select(id_col)
        if reserved_ids is None
        else existing.select(id_col).union(reserved_ids.select(id_col))
    )
    return existing.unionByName(
        assign_ids(merged.filter(is_new), key, id_col, used_ids)
    )


def derived_id(name: Column, attempt: int) -> Column:
    """Derive a deterministic ID from the first 60 bits of the name's MD5 hash, avoiding a global counter."""
    hash_input = concat(name, lit(f"#{attempt}")) if attempt else name
    return conv(substring(md5(hash_input), 1, 15), 16, 10).cast("long")


def assign_ids(df: DataFrame, key: str, id_col: str, used_ids: DataFrame) -> DataFrame:
    """Assign each row a unique positive ID that is not in ``used_ids``. ``key`` must be unique.

    IDs are hashed from the key. Collisions are rare and are rehashed until none remain.
    """
    df = df.withColumn(id_col, derived_id(col(key), 0))
    for attempt in count(1):
        conflicting_ids = used_ids.join(df.select(id_col), id_col, "left_semi")
        all_ids = df.select(id_col, lit(True).alias("is_new")).union(
            conflicting_ids.select(id_col, lit(False))
        )
        collisions = (
            all_ids.groupBy(id_col)
            .agg(bool_or("is_new").alias("_is_new"), F.count("*").alias("_n_claims"))
            .filter(col("_is_new") & ((col("_n_claims") > 1) | (col(id_col) == 0)))
        )
        if collisions.isEmpty():
            return df
        rehashed_id = when(col("_is_new"), derived_id(col(key), attempt)).otherwise(
            col(id_col)
        )
        df = materialize(
            df.join(collisions, id_col, "left")
            .withColumn(id_col, rehashed_id)
            .select(df.columns)
        )
