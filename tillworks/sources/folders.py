"""Readers that load folders of documents as (file_name, body) rows.

A folder is either a regular directory or a packed folder: a Parquet table with these two columns, whose path ends
in '.parquet'. Use packed folders to store millions of small files. Both formats yield the same rows, including
for empty files and names starting with '_' or '.', which Spark's readers skip.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, replace, url_decode

from tillworks.functions.binary import decode_utf8
from tillworks.scratch import new_scratch_path
from tillworks.sources import filesystem
from tillworks.sources.tables import (
    FILES_SCHEMA,
    to_exact_glob,
    file_stream,
    create_literal_df,
    stream_parquet,
    table_path,
)


def is_packed(folder: str) -> bool:
    """Return whether the path refers to a folder packed as a Parquet table."""
    return str(folder).rstrip("/").endswith(".parquet")


def scanned_file_name() -> Column:
    """Return the source file name for each row of a file scan."""
    return url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B")))


def read_folder(
    spark: SparkSession, folder: str, missing_ok: bool = False
) -> DataFrame:
    """Read a folder or a single file as one row per file. With ``missing_ok``, a missing path yields no rows."""
    if not filesystem.exists(spark, folder):
        if missing_ok:
            return create_literal_df(spark, [], FILES_SCHEMA)
        raise FileNotFoundError(folder)
    path = filesystem.escape_glob(str(folder))
    if is_packed(folder):
        return spark.read.schema(FILES_SCHEMA).parquet(path)
    files = _to_file_rows(spark.read.text(path, wholetext=True))
    skipped_files = filesystem.list_skipped_files(spark, folder)
    return files.union(_read_copies(spark, skipped_files)) if skipped_files else files


def _read_copies(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Read files via numbered scratch copies. Spark still skips empty copies, so their body defaults to ''."""
    scratch_dir = new_scratch_path(spark, "copies")
    for index, path in enumerate(paths.values()):
        filesystem.copy_file(spark, path, filesystem.join(scratch_dir, str(index)))
    copies = _to_file_rows(
        spark.read.text(filesystem.escape_glob(scratch_dir), wholetext=True)
    ).toDF("copy", "body")
    original_names = create_literal_df(
        spark, list(enumerate(paths)), "copy string, file_name string"
    )
    return original_names.join(copies, "copy", "left").select(
        "file_name", coalesce("body", lit("")).alias("body")
    )


def read_packed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a packed folder stored alongside the tables in ``data_dir``."""
    return read_folder(spark, table_path(data_dir, name))


def read_folder_stream(
    spark: SparkSession,
    folder: str,
    max_files: int | None = None,
    side_pack: str | None = None,
) -> DataFrame:
    """Stream files as they arrive in a folder, which need not exist yet.

    A regular directory requires ``side_pack``, a path that must persist as long as the stream's checkpoint. On each
    start, the files that Spark's readers skip are appended to it so that the stream includes them.
    """
    if is_packed(folder):
        return stream_parquet(spark, folder, FILES_SCHEMA, max_files)
    if side_pack is None:
        raise ValueError(
            "A stream over a real folder needs a side_pack for the files that Spark would skip"
        )
    if filesystem.exists(spark, folder) and (
        skipped_files := filesystem.list_skipped_files(spark, folder)
    ):
        _append_to_pack(_read_copies(spark, skipped_files), side_pack)
    files = _to_file_rows(
        file_stream(spark, max_files).text(to_exact_glob(folder), wholetext=True)
    )
    return files.union(stream_parquet(spark, side_pack, FILES_SCHEMA))


def _append_to_pack(files: DataFrame, pack_path: str) -> None:
    if filesystem.exists(files.sparkSession, pack_path):
        existing_files = files.sparkSession.read.schema(FILES_SCHEMA).parquet(
            filesystem.escape_glob(pack_path)
        )
        files = files.join(existing_files, "file_name", "left_anti")
    if not files.isEmpty():
        files.write.mode("append").parquet(pack_path)


def _to_file_rows(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        scanned_file_name().alias("file_name"), decode_utf8("value").alias("body")
    )
