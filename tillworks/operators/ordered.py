"""Skew-tolerant window operations: running sums, lag/lead and runs of equal values within ordered groups.

A standard window processes each group in a single task. Here, hot groups are range-partitioned into slices by
their order columns. The window runs within each slice, and one summary row per slice carries values across slice
boundaries. With no hot groups, this reduces to a standard window.
"""

from collections.abc import Callable, Mapping
from copy import copy
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    from_json,
    get,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from tillworks.functions.columns import ColumnNames, as_list
from tillworks.operators import skew
from tillworks.scratch import checkpoint_dataframe, materialize
from tillworks.sizes import estimate_num_tasks

Columns = Mapping[str, Column]

# Number of low bits in which monotonically_increasing_id() stores a row's index within its partition.
ROW_INDEX_BITS = 33


def sort_with_row_number(
    df: DataFrame, order_by: ColumnNames, output_col: str
) -> DataFrame:
    """Sort a DataFrame globally, once, and add a 1-based row number in ``output_col``.

    The resulting partitions are ordered, as are any files written from them. Ties in ``order_by`` are
    numbered arbitrarily, and large groups of ties are split by input partition.
    """
    sort_cols = [*as_list(order_by), "_origin"]
    # Set the partition count explicitly: duplicates compress so well that Spark would coalesce their partitions.
    ranged = df.withColumn("_origin", spark_partition_id()).repartitionByRange(
        estimate_num_tasks(df), *sort_cols
    )
    sorted_df = checkpoint_dataframe(
        ranged.sortWithinPartitions(*sort_cols).drop("_origin")
    )
    row_index = monotonically_increasing_id().bitwiseAND(2**ROW_INDEX_BITS - 1)
    indexed = sorted_df.withColumns(
        {"_partition": spark_partition_id(), "_place": row_index}
    )

    # One row per partition regardless of table size, so the global window and broadcast are safe.
    partition_counts = indexed.groupBy("_partition").count()
    row_offset = F.sum("count").over(Window.orderBy("_partition")) - col("count")
    offsets = broadcast(
        partition_counts.select("_partition", row_offset.alias("_n_before"))
    )
    numbered = indexed.join(offsets, "_partition").withColumn(
        output_col, col("_n_before") + col("_place") + 1
    )
    return numbered.drop("_partition", "_place", "_n_before")


class OrderedGroups:
    """Window operations partitioned by ``keys`` and sorted by ``order_by`` ascending, nulls first.

    With no keys, all rows form one group. ``sample_from`` is only used to choose split points for hot groups.
    It can be any table with these columns and a similar distribution, such as the uncleaned input. A higher
    ``row_weight`` produces smaller slices, for rows that are expensive to process.
    """

    def __init__(
        self,
        sample_from: DataFrame,
        keys: ColumnNames,
        order_by: ColumnNames,
        row_weight: int = 1,
    ):
        self.keys = as_list(keys)
        self.order = as_list(order_by)
        self.cuts = skew.find_split_points(
            sample_from, self.keys, self.order, row_weight
        )

    def scan(
        self,
        df: DataFrame,
        sums: Columns | None = None,
        previous: Columns | None = None,
        following: Columns | None = None,
        drop_copies: bool = False,
        then_by: ColumnNames = (),
    ) -> DataFrame:
        """Add a window column for each entry in ``sums``, ``previous`` and ``following``.

        ``sums`` are running totals over the group's preceding rows, 0 for the first. ``previous`` and
        ``following`` are lag and lead values, null at group boundaries; they require a unique ordering.
        ``drop_copies`` first deduplicates on the key and order columns. ``then_by`` breaks ties. Tied rows
        always share a slice, so ``then_by`` values are never sampled and may be arbitrarily large.
        """
        sums, previous, following = sums or {}, previous or {}, following or {}
        window = Window.partitionBy(*self.keys, "_slice").orderBy(
            *self.order, *as_list(then_by)
        )
        sliced = self._without_copies(df, window) if drop_copies else self._sliced(df)
        window_cols = _window_columns(window, sums, previous, following)
        if not self.cuts:
            return sliced.withColumns(window_cols).drop("_slice")

        is_first = lag("_slice").over(window).isNull()
        is_last = lead("_slice").over(window).isNull()
        windowed = sliced.withColumns(
            {**window_cols, "_is_first": is_first, "_is_last": is_last}
        )
        carry = col("_carry")
        adjusted_cols = {
            **{name: col(name) + coalesce(carry[name], lit(0)) for name in sums},
            **{
                name: when(col("_is_first"), carry[name]).otherwise(col(name))
                for name in previous
            },
            **{
                name: when(col("_is_last"), carry[name]).otherwise(col(name))
                for name in following
            },
        }
        joined = self._with_carry(
            windowed, self._carries(sliced, sums, previous, following)
        )
        return joined.withColumns(adjusted_cols).drop(
            "_slice", "_is_first", "_is_last", "_carry"
        )

    def hot_apart(
        self, df: DataFrame, func: Callable[[DataFrame, "OrderedGroups"], DataFrame]
    ) -> DataFrame:
        """Apply ``func`` to hot and non-hot groups separately, so the latter stay unsplit and are shuffled only once."""
        if not self.cuts:
            return func(df, self)
        unsplit_groups = copy(self)
        unsplit_groups.cuts = []
        return func(df.filter(~self._is_hot()), unsplit_groups).unionByName(
            func(df.filter(self._is_hot()), self)
        )

    def _is_hot(self) -> Column:
        return skew.key_hash(self.keys).isin(
            sorted({split.key_hash for split in self.cuts})
        )

    def numbered(
        self, df: DataFrame, output_col: str, then_by: ColumnNames = ()
    ) -> DataFrame:
        """Add consecutive 1-based row numbers within each group. ``then_by`` breaks ties."""
        return self.scan(df, sums={output_col: lit(1)}, then_by=then_by).withColumn(
            output_col, col(output_col) + 1
        )

    def blocks(self, df: DataFrame, value_col: str, block_size: int) -> DataFrame:
        """Collect each group's sorted values into arrays of up to ``block_size`` elements.

        Returns the keys, a zero-based ``block_no`` and ``values``. ``value_col`` must be non-null and sort
        consistently with the order columns, which only determine the slices and are not shuffled. Each value is
        shuffled once, or twice if it falls in a partial block of a hot group's slice.
        """
        return self.hot_apart(
            df, lambda subset, groups: groups._blocks(subset, value_col, block_size)
        )

    def _blocks(self, df: DataFrame, value_col: str, block_size: int) -> DataFrame:
        rows = self._sliced(df)
        ranked = rows.withColumn(
            "_place",
            row_number().over(
                Window.partitionBy(*self.keys, "_slice").orderBy(value_col)
            ),
        )
        if self.cuts:
            ranked = self._with_carry(
                ranked, self._carries(rows, {"n_before": lit(1)}, {}, {})
            )
            ranked = ranked.withColumn("_place", col("_place") + col("_carry.n_before"))
        by_block = ranked.groupBy(
            *self.keys,
            "_slice",
            expr(f"(_place - 1) div {block_size}").alias("block_no"),
        )
        blocks = by_block.agg(sort_array(collect_list(value_col)).alias("values")).drop(
            "_slice"
        )
        if not self.cuts:
            return blocks
        is_full = size("values") == block_size
        merged_values = sort_array(flatten(collect_list("values")))
        return blocks.filter(is_full).union(
            blocks.filter(~is_full).groupBy(*self.keys, "block_no").agg(merged_values)
        )

    def spans(
        self, df: DataFrame, value_col: str, drop_copies: bool = False
    ) -> DataFrame:
        """Return one row per run of consecutive equal ``value_col`` values (gaps and islands). Nulls compare equal.

        The result has the keys, ``value_col``, a 1-based ``span_no`` and ``n_rows``. The structs ``first``,
        ``last`` and ``next`` hold the order columns of the span's first row, its last row and the row after it.
        """
        windowed = self.scan(
            df.select(*self.keys, *self.order, value_col),
            sums={"_index": lit(1)},
            previous={"_before": col(value_col)},
            following={"_after": col(value_col), "_goes_on": lit(True)},
            drop_copies=drop_copies,
        )
        boundary_flags = {
            "_opens": (col("_index") == 0) | ~col("_before").eqNullSafe(col(value_col)),
            "_closes": col("_goes_on").isNull()
            | ~col("_after").eqNullSafe(col(value_col)),
        }
        is_start = col("_opens")
        is_end = col("_closes")
        sort_key = struct(*self.order)
        boundaries = (
            windowed.withColumns(boundary_flags)
            .filter(is_start | is_end)
            .drop("_before", "_after", "_goes_on")
        )
        boundaries = self.scan(
            materialize(boundaries) if self.cuts else boundaries,
            sums={"_spans_before": is_end.cast("int")},
            previous={"_opening_place": sort_key, "_opening_index": col("_index")},
            following={"next": sort_key},
        )
        return boundaries.filter(is_end).select(
            *self.keys,
            (col("_spans_before") + 1).alias("span_no"),
            value_col,
            when(is_start, sort_key).otherwise(col("_opening_place")).alias("first"),
            sort_key.alias("last"),
            "next",
            when(is_start, 1)
            .otherwise(col("_index") - col("_opening_index") + 1)
            .alias("n_rows"),
        )

    def _without_copies(self, df: DataFrame, window: WindowSpec) -> DataFrame:
        """Assign slices and deduplicate. Duplicates are adjacent after the window sort, so no extra shuffle is needed.

        A heavily duplicated row cannot be split across slices and shows up as a repeated split point. In that
        case ``distinct`` is used instead, which reduces the duplicates before the shuffle.
        """
        if len(set(self.cuts)) < len(self.cuts):
            return self._sliced(df.distinct())
        is_duplicate = reduce(
            and_,
            [lag(c).over(window).eqNullSafe(col(c)) for c in [*self.order, "_slice"]],
        )
        return (
            self._sliced(df)
            .withColumn("_is_repeat", is_duplicate)
            .filter(~col("_is_repeat"))
            .drop("_is_repeat")
        )

    def _sliced(self, df: DataFrame) -> DataFrame:
        """Add ``_slice``, the number of split points at or before the row, using binary search (one step per bit)."""
        position = skew.position(self.keys, self.order)
        sliced = df.withColumn("_slice", lit(0))
        if not self.cuts:
            return sliced
        splits_type = ArrayType(df.select(position).schema[0].dataType)
        for bit in reversed(range(len(self.cuts).bit_length())):
            midpoints = ",".join(
                split.position for split in self.cuts[2**bit - 1 :: 2 ** (bit + 1)]
            )
            midpoint = get(
                from_json(lit(f"[{midpoints}]"), splits_type, skew.POSITION_FORMAT),
                "_slice",
            )
            sliced = sliced.withColumn(
                "_slice", 2 * col("_slice") + when(position >= midpoint, 1).otherwise(0)
            )
        return sliced

    def _carries(
        self, df: DataFrame, sums: Columns, previous: Columns, following: Columns
    ) -> DataFrame:
        """Compute the sum, lag and lead values carried into each slice of a hot group from its other slices."""
        sort_key = struct(*self.order)
        summaries = (
            df.filter(self._is_hot())
            .groupBy(*self.keys, "_slice")
            .agg(
                *[F.sum(column).alias(name) for name, column in sums.items()],
                *[
                    max_by(column, sort_key).alias(name)
                    for name, column in previous.items()
                ],
                *[
                    min_by(column, sort_key).alias(name)
                    for name, column in following.items()
                ],
            )
        )
        agg_cols = [
            {name: col(name) for name in columns}
            for columns in (sums, previous, following)
        ]
        carries = summaries.withColumns(
            _window_columns(Window.partitionBy(*self.keys).orderBy("_slice"), *agg_cols)
        )
        return carries.select(struct("*").alias("_carry"))

    def _with_carry(self, df: DataFrame, carries: DataFrame) -> DataFrame:
        """Broadcast join each slice's carry values onto its rows.

        The broadcast is small: only hot groups have carry values, and they have fewer than 2 * ``MAX_SLICES`` slices.
        """
        same_slice = [
            col(name).eqNullSafe(col("_carry")[name]) for name in [*self.keys, "_slice"]
        ]
        return df.join(broadcast(carries), same_slice, "left")


def _window_columns(
    window: WindowSpec, sums: Columns, previous: Columns, following: Columns
) -> dict[str, Column]:
    preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
    return {
        **{
            name: coalesce(F.sum(column).over(preceding_frame), lit(0))
            for name, column in sums.items()
        },
        **{name: lag(column).over(window) for name, column in previous.items()},
        **{name: lead(column).over(window) for name, column in following.items()},
    }
