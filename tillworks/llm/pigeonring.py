"""Link 64-bit fingerprints within a Hamming distance using the pigeonring principle (Qin and Xiao, 2018).

The bits are partitioned into a ring of m segments. If two fingerprints differ in at most t bits, there is a start
segment from which every chain of l consecutive segments differs in at most l * t / m bits. The leading segments,
whose threshold is below one bit, must match exactly and form the bucket key. Within a bucket, the longer chains
prune candidate pairs, and only the remaining pairs get the full Hamming distance check.

All fingerprints in a bucket share its key, so they can differ only in the remaining bits. An oversized bucket can
therefore be split recursively, without losing an edge, by building a new ring from those bits.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_count, col, lit

from tillworks.llm.workers import prepare_workers
from tillworks.operators.joins import skewed_join
from tillworks.scratch import drop_materialized, materialize

MAX_BUCKET_SIZE = 1024
ALL_BITS = -1
BUCKET_COLUMNS = ["ring", "start", "head", "key"]
BUCKETED_SCHEMA = "ring long, start long, head long, key long, fingerprint long"


@dataclass(frozen=True)
class Pigeonring:
    """A pigeonring filter for one maximum distance. A ``ring`` is the mask of the bits to split into segments."""

    max_distance: int

    @property
    def n_segments(self) -> int:
        """The minimum segment count for which the first two segments of a chain must match exactly."""
        return 2 * self.max_distance + 1

    @property
    def budgets(self) -> np.ndarray:
        """The Hamming distance thresholds for chains of 1, 2, ... segments. The last chain is the whole ring."""
        return np.arange(1, self.n_segments + 1) * self.max_distance // self.n_segments

    def chain_masks(self, rings: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the bitmasks of the chains of 1, 2, ... segments for each ring and start."""
        unique_rings, ring_indices = np.unique(rings, return_inverse=True)
        return np.stack(
            [_chain_masks(int(ring), self.n_segments) for ring in unique_rings]
        )[ring_indices, starts]

    def bucketed(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Assign each (ring, fingerprint) one bucket per start, keyed by its bits in ``head`` and outside the ring."""
        for batch in filter(len, batches):
            rings, fingerprints = (
                np.repeat(column.to_numpy(), self.n_segments)
                for column in batch.columns
            )
            starts = np.tile(np.arange(self.n_segments), len(batch))
            head_masks = self.chain_masks(rings, starts)[
                :, np.count_nonzero(self.budgets == 0) - 1
            ]
            keys = fingerprints & (head_masks | ~rings)
            yield pa.record_batch(
                [rings, starts, head_masks, keys, fingerprints],
                [*BUCKET_COLUMNS, "fingerprint"],
            )

    def links(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield at most one edge per row, to its connected component's first row. Input must be sorted by bucket."""
        for columns, bucket_ends in _rebatch_by_bucket(batches):
            rings, starts, _, _, fingerprints = columns
            roots = _find_component_roots(
                len(fingerprints),
                *self._close_pairs(fingerprints, rings, starts, bucket_ends),
            )
            is_non_root = roots != np.arange(len(roots))
            yield pa.record_batch(
                [fingerprints[is_non_root], fingerprints[roots[is_non_root]]],
                ["node", "other"],
            )

    def _close_pairs(
        self,
        fingerprints: np.ndarray,
        rings: np.ndarray,
        starts: np.ndarray,
        bucket_ends: np.ndarray,
    ) -> np.ndarray:
        """Find row pairs in the same bucket that satisfy every chain's threshold, one row offset at a time."""
        checks = [
            check
            for check in zip(self.chain_masks(rings, starts).T, self.budgets)
            if check[1] > 0
        ]
        pairs = [np.empty((2, 0), np.int64)]
        rows = np.arange(len(fingerprints))
        offset = 1
        while len(rows := rows[rows + offset < bucket_ends[rows]]):
            candidates = rows
            diff_bits = fingerprints[rows] ^ fingerprints[rows + offset]
            # The last check covers the whole ring, so it is the full Hamming distance check.
            for masks, threshold in checks:
                within_threshold = (
                    np.bitwise_count((diff_bits & masks[candidates]).view(np.uint64))
                    <= threshold
                )
                candidates = candidates[within_threshold]
                diff_bits = diff_bits[within_threshold]
            pairs.append(np.stack([candidates, candidates + offset]))
            offset += 1
        return np.concatenate(pairs, axis=1)


@lru_cache(maxsize=4096)
def _chain_masks(ring: int, n_segments: int) -> np.ndarray:
    bits = np.array(
        [1 << position for position in range(64) if ring >> position & 1], np.uint64
    )
    segments = np.array(
        [segment.sum() for segment in np.array_split(bits, n_segments)], np.uint64
    )
    return np.stack(
        [np.roll(segments, -start).cumsum() for start in range(n_segments)]
    ).view(np.int64)


def _rebatch_by_bucket(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Realign sorted batches to bucket boundaries. Yield their columns and each row's bucket end offset."""
    buffered = np.empty((len(BUCKET_COLUMNS) + 1, 0), np.int64)
    for batch in batches:
        columns = np.concatenate(
            [buffered, [column.to_numpy() for column in batch.columns]], axis=1
        )
        ends = np.flatnonzero((columns[:-1, 1:] != columns[:-1, :-1]).any(axis=0)) + 1
        if len(ends):
            yield columns[:, : ends[-1]], np.repeat(ends, np.diff(ends, prepend=0))
        buffered = columns[:, ends.max(initial=0) :]
    if n_rows := buffered.shape[1]:
        yield buffered, np.full(n_rows, n_rows)


def _find_component_roots(
    n_rows: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the lowest row index in each row's connected component, given the edges (left, right)."""
    roots = np.arange(n_rows)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    return roots


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return edges (node, other) with the same connected components as all ``fingerprint`` pairs within the distance.

    The edge count is linear in the number of distinct fingerprints. ``max_bucket_size`` bounds the work per task
    and does not affect connectivity.
    """
    if not 0 <= max_distance < 32:
        raise ValueError(
            "The distance must be at least 0 and less than half of a fingerprint's 64 bits"
        )
    prepare_workers(fingerprints.sparkSession)
    pigeonring = Pigeonring(max_distance)
    remaining_bits = col("ring").bitwiseXOR(col("head"))
    # With fewer remaining bits than segments, bucket size is already bounded by the possible values of those bits.
    is_oversized = (col("count") > max_bucket_size) & (
        bit_count(remaining_bits) >= pigeonring.n_segments
    )
    pending = fingerprints.select(
        lit(ALL_BITS).cast("long").alias("ring"), "fingerprint"
    )
    finalized_dfs, materialized_dfs = [], []
    while True:
        bucketed = materialize(
            pending.distinct().mapInArrow(pigeonring.bucketed, BUCKETED_SCHEMA)
        )
        oversized = materialize(
            bucketed.groupBy(*BUCKET_COLUMNS).count().filter(is_oversized).drop("count")
        )
        materialized_dfs += [bucketed, oversized]
        if oversized.isEmpty():
            break
        finalized_dfs.append(
            skewed_join(bucketed, oversized, BUCKET_COLUMNS, "left_anti")
        )
        pending = skewed_join(bucketed, oversized, BUCKET_COLUMNS, "left_semi").select(
            remaining_bits.alias("ring"), "fingerprint"
        )

    buckets = (
        reduce(DataFrame.union, finalized_dfs, bucketed)
        .repartition(*BUCKET_COLUMNS)
        .sortWithinPartitions("key", *bucketed.columns)
    )
    edges = materialize(buckets.mapInArrow(pigeonring.links, "node long, other long"))
    drop_materialized(*materialized_dfs)
    return edges
