"""Streaming sources for directory trees that may contain millions of small files.

Spark's file source collects every path on the driver and launches a task for each directory and file it lists.
Here, executors list a locally mounted tree level by level, with a shuffle between levels, and the state store tracks
the paths already seen. Other file systems require Hadoop clients, so they fall back to Spark's file source.

A mounted tree is listed again on every trigger, so a replayed micro-batch may contain more files than the original
attempt. A sink that evaluates a replayed batch must therefore persist the additional rows.
"""

import os
import re
from codecs import BOM_UTF8
from collections.abc import Callable, Iterator, Sequence
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    least,
    lit,
    replace,
    sequence,
    split,
    unix_micros,
    url_decode,
)
from pyspark.sql.types import StructType

from tillworks.functions.binary import decode_utf8
from tillworks.sizes import estimate_num_tasks
from tillworks.sources import filesystem
from tillworks.sources.tables import file_stream

ANY_FOLDER = "*"
LOCAL_FS_SCHEME = "file:"
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
BATCH_BYTES = 1 << 21
SPLIT_BYTES = 1 << 22


def stream_files(
    spark: SparkSession, root: str, levels: Sequence[str], name_pattern: str
) -> DataFrame:
    """Stream each new file once as ``path``, ``modified_us`` (epoch microseconds) and ``content``.

    ``levels`` lists the directories between ``root`` and the files, each a literal name or ``ANY_FOLDER``. ``root``
    need not exist yet. Only non-empty files whose name fully matches the regex ``name_pattern`` are included.
    """
    if not _is_local_fs(spark, root):
        scan = (
            file_stream(spark)
            .format("binaryFile")
            .schema(BINARY_FILE_SCHEMA)
            .load(_build_glob(root, levels))
        )
        return _select_matching_files(
            scan,
            name_pattern,
            unix_micros("modificationTime").alias("modified_us"),
            col("content"),
        )

    def read_file(path: bytes, modified_us: int) -> Iterator[tuple]:
        with open(path, "rb") as file:
            yield path, modified_us, file.read()

    files = _repartition_by_all_columns(
        _stream_new_files(spark, root, levels, name_pattern).select(
            "path", "modified_us"
        )
    )
    contents = _flat_map(
        files, read_file, "path binary, modified_us bigint, content binary"
    )
    return contents.withColumn("path", decode_utf8("path"))


def stream_lines(
    spark: SparkSession,
    root: str,
    levels: Sequence[str],
    name_pattern: str,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Stream (path, line) for the same files as ``stream_files``, splitting on LF only and stripping a leading BOM.

    Large files are divided into input splits. Each task reads the lines that start within its splits.
    """
    if not _is_local_fs(spark, root):
        scan = file_stream(spark).text(_build_glob(root, levels), lineSep="\n")
        return _select_matching_files(
            scan, name_pattern, decode_utf8("value").alias("line")
        )

    def read_split(path: bytes, start: int, stop: int) -> Iterator[tuple]:
        with open(path, "rb") as file:
            if start:
                file.seek(start - 1)
                file.readline(stop - start + 1)
            data = file.read(stop - file.tell())
            if data and not data.endswith(b"\n"):
                data += file.readline()
        if data := data if start else data.removeprefix(BOM_UTF8):
            yield path, data.removesuffix(b"\n")

    start = explode(sequence(lit(0), col("size") - 1, lit(split_bytes)))
    stop = least(col("start") + split_bytes, "size").alias("stop")
    splits = (
        _stream_new_files(spark, root, levels, name_pattern)
        .withColumn("start", start)
        .select("path", "start", stop)
    )
    texts = _flat_map(
        _repartition_by_all_columns(splits), read_split, "path binary, text binary"
    ).withColumn("path", decode_utf8("path"))
    return texts.select("path", explode(split(decode_utf8("text"), "\n")).alias("line"))


def _is_local_fs(spark: SparkSession, root: str) -> bool:
    return filesystem.qualify_path(spark, root).startswith(LOCAL_FS_SCHEME)


def _build_glob(root: str, levels: Sequence[str]) -> str:
    return filesystem.join(filesystem.escape_glob(str(root)), *levels)


def _select_matching_files(
    scan: DataFrame, name_pattern: str, *columns: Column
) -> DataFrame:
    path = url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
    return scan.select(path.alias("path"), *columns).filter(
        col("path").rlike(rf"/(?:{name_pattern})\z")
    )


def _stream_new_files(
    spark: SparkSession, root: str, levels: Sequence[str], name_pattern: str
) -> DataFrame:
    """Stream the ``path``, ``modified_us`` and ``size`` of files not seen in an earlier micro-batch."""
    matches_name = re.compile(name_pattern.encode()).fullmatch

    def scan_dir(directory: bytes) -> Iterator[os.DirEntry]:
        with suppress(FileNotFoundError, NotADirectoryError), os.scandir(
            directory
        ) as entries:
            yield from entries

    def list_subdirs(directory: bytes) -> Iterator[tuple]:
        return ((entry.path,) for entry in scan_dir(directory) if entry.is_dir())

    def list_files(directory: bytes) -> Iterator[tuple]:
        for entry in scan_dir(directory):
            if (
                matches_name(entry.name)
                and entry.is_file()
                and (file_stat := entry.stat()).st_size
            ):
                yield entry.path, file_stat.st_mtime_ns // 1000, file_stat.st_size

    triggers = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    directories = triggers.select(
        lit(
            filesystem.qualify_path(spark, root).removeprefix(LOCAL_FS_SCHEME).encode()
        ).alias("path")
    )
    for level in levels:
        if level == ANY_FOLDER:
            directories = _repartition_by_all_columns(
                _flat_map(directories, list_subdirs, "path binary")
            )
        else:
            directories = directories.select(
                concat("path", lit(f"/{level}".encode())).alias("path")
            )
    return _flat_map(
        directories, list_files, "path binary, modified_us bigint, size bigint"
    ).dropDuplicates(["path"])


def _repartition_by_all_columns(df: DataFrame) -> DataFrame:
    return df.repartition(estimate_num_tasks(df), *df.columns)


def _flat_map(
    df: DataFrame, func: Callable[..., Iterator[tuple]], schema: str
) -> DataFrame:
    """Flat-map ``func`` over each row's values, buffering about ``BATCH_BYTES`` of output at a time.

    ``func`` should be a nested function, so it is serialized with the task and executors do not need this library.
    """
    columns = StructType.fromDDL(schema).names

    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            [pa.array(values) for values in zip(*rows)], names=columns
        )

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_bytes = [], 0
        input_rows = (
            values for batch in batches for values in zip(*batch.to_pydict().values())
        )
        for row in (row for values in input_rows for row in func(*values)):
            buffer.append(row)
            n_bytes += sum(len(value) for value in row if isinstance(value, bytes))
            if n_bytes >= BATCH_BYTES:
                yield to_record_batch(buffer)
                buffer, n_bytes = [], 0
        if buffer:
            yield to_record_batch(buffer)

    return df.mapInArrow(map_batches, schema)
