"""Detect skewed keys that are too large for one task, and compute their split points.

A slice is the part of a key that one task processes: ``spark.tillworks.sliceRows`` rows, or more if the table
would otherwise have over ``MAX_SLICES`` slices. A key that spans several slices is hot. Hot keys are detected by
sampling, which never affects correctness: missing one only hurts performance.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    lit,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

SLICE_ROWS_SETTING = "spark.tillworks.sliceRows"
DEFAULT_SLICE_ROWS = 100_000
MIN_SLICES = 4
SLICES_PER_PARTITION = 4
MAX_SLICES = 16_384
SAMPLES_PER_SLICE = 20
POSITION_FORMAT = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

# Iterative jobs join the same table repeatedly, and should sample it only once.
_hot_key_cache: WeakKeyDictionary[DataFrame, dict[tuple, dict[int, int]]] = (
    WeakKeyDictionary()
)


@dataclass(frozen=True)
class SplitPoint:
    """A boundary within a hot key at which a new slice begins. ``position`` is JSON-encoded."""

    key_hash: int
    position: str


def key_hash(keys: Sequence[str]) -> Column:
    """Hash key columns of any type to a long. With no keys, all rows get the same value."""
    return xxhash64(*keys) if keys else lit(0).cast("long")


def position(keys: Sequence[str], order_by: Sequence[str]) -> Column:
    """Build a sort key that orders rows by key hash, then by ``order_by``."""
    return struct(key_hash(keys).alias("_key_hash"), *order_by)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map each hot key's ``key_hash`` to its number of slices. Requires one scan of the key columns."""
    cache_key = tuple(keys), *_slice_limits(df)
    cache = _hot_key_cache.setdefault(df, {})
    if cache_key not in cache:
        cache[cache_key] = _count_slices(df, *cache_key)
    return cache[cache_key]


def find_split_points(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], row_weight: int = 1
) -> list[SplitPoint]:
    """Return the sorted split points that divide each hot key into slices of roughly equal size.

    Each row counts ``row_weight`` times. The sample has ``SAMPLES_PER_SLICE`` rows per slice, so its size
    is bounded regardless of the size of ``df``.
    """
    min_rows, max_slices = _slice_limits(df, row_weight)
    n_rows = df.count()
    if n_rows < MIN_SLICES * min_rows:
        return []
    slice_rows = max(min_rows, n_rows / max_slices)
    fraction = min(1.0, SAMPLES_PER_SLICE / slice_rows)
    sample = df.select(*keys, *order_by).sample(fraction=fraction, seed=0)
    positions = sample.agg(
        explode(sort_array(collect_list(position(keys, order_by)))).alias("place")
    )
    rows = positions.select(
        "place._key_hash", to_json("place", POSITION_FORMAT)
    ).collect()

    split_points = []
    for _, key_rows in groupby(rows, key=itemgetter(0)):
        candidates = list(key_rows)
        n_slices = round(len(candidates) / (fraction * slice_rows))
        split_points += [
            SplitPoint(*candidates[len(candidates) * i // n_slices])
            for i in range(1, n_slices)
        ]
    return split_points


def _slice_limits(df: DataFrame, row_weight: int = 1) -> tuple[int, int]:
    """Return the minimum rows per slice and the maximum slices per table."""
    conf = df.sparkSession.conf
    min_rows = max(
        1, int(conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS))) // row_weight
    )
    return min_rows, min(
        MAX_SLICES, SLICES_PER_PARTITION * int(conf.get("spark.sql.shuffle.partitions"))
    )


def _count_slices(
    df: DataFrame, keys: Sequence[str], min_rows: int, max_slices: int
) -> dict[int, int]:
    fraction = min(1.0, SAMPLES_PER_SLICE / min_rows)
    sample = (
        df.select(*keys)
        .sample(fraction=fraction, seed=0)
        .select(key_hash(keys).alias("key"))
    )
    # The rollup adds the total sample size under a null key.
    frequent = sample.rollup("key").count().filter(col("count") > fraction * min_rows)
    counts = dict(frequent.orderBy(desc("count"), "key").take(max_slices + 1))
    samples_per_slice = max(fraction * min_rows, counts.pop(None, 0) / max_slices)
    slice_counts = {
        key: round(n_samples / samples_per_slice) for key, n_samples in counts.items()
    }
    return {key: n_slices for key, n_slices in slice_counts.items() if n_slices > 1}
