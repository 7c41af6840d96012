"""Helpers for running NumPy code on executors: library distribution and size-bounded Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

import tillworks
from tillworks.scratch import get_application_folder
from tillworks.sources import filesystem

SLICE_SIZE = 2**21
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_shipped_app_ids: set[str] = set()
_ship_lock = Lock()


def share_file(spark: SparkSession, label: str, suffix: str, content: bytes) -> str:
    """Write a uniquely named file that executors can fetch for as long as the application runs."""
    path = (
        filesystem.UniquePath(spark, get_application_folder(spark).path, label).path
        + suffix
    )
    filesystem.write_bytes(spark, path, [content])
    return path


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to executors and cap the Arrow batch size, unless the session already sets a limit."""
    _ship_library(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(SLICE_SIZE))


def _ship_library(spark: SparkSession) -> None:
    """Zip this library and add it to the executors' Python path, once per application.

    Skipped if the library was imported from an archive, since spark-submit has already distributed it.
    """
    sc = spark.sparkContext
    package_dir = Path(tillworks.__file__).parent
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        sc.addPyFile(share_file(spark, "library", ".zip", zip_buffer.getvalue()))
        _shipped_app_ids.add(sc.applicationId)


def iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    """Split an array into slices of about ``SLICE_SIZE`` bytes or list elements.

    Values are never split, so a slice may exceed the limit by up to one value.
    """
    _, starts, lengths = np.unique(
        value_offsets(values)[:-1] // SLICE_SIZE, return_index=True, return_counts=True
    )
    return (values.slice(start, length) for start, length in zip(starts, lengths))


def map_slices(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    column: Column,
    return_type: str,
) -> Column:
    """Apply ``func`` to each slice (see ``iter_slices``) of a binary or array column that has no nulls."""
    prepare_workers(spark)

    @arrow_udf(return_type)
    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_slices(batch))

    return apply_to_slices(column)


def _raw_offsets(values: pa.Array) -> np.ndarray:
    is_large = pa.types.is_large_binary(values.type) or pa.types.is_large_list(
        values.type
    )
    offsets = np.frombuffer(
        values.buffers()[1],
        np.int64 if is_large else np.int32,
        values.offset + len(values) + 1,
    )
    return offsets[values.offset :].astype(np.int64)


def value_offsets(values: pa.Array) -> np.ndarray:
    """Return the start offset of each binary or list value and the final end offset, rebased to zero."""
    offsets = _raw_offsets(values)
    return offsets - offsets[0]


def value_bytes(values: pa.Array) -> np.ndarray:
    """Return a zero-copy view of the concatenated bytes of a binary array."""
    offsets = _raw_offsets(values)
    return np.frombuffer(values.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``value_bytes`` and ``value_offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def offsets_from_sizes(sizes: np.ndarray) -> np.ndarray:
    """Convert value sizes to cumulative offsets starting at zero."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_within_groups(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its group: sizes (2, 3) give 0, 1, 0, 1, 2."""
    offsets = offsets_from_sizes(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)
