"""Writers for reports, run logs, JSON exports and tables.

An output is a folder of part files, written in parallel. An existing folder is overwritten only if it
contains nothing but files from a previous write.
"""

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    format_string,
    isnan,
    map_from_entries,
    regexp_replace,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, StructField, TimestampNTZType

from tillworks.functions.columns import ColumnNames, as_list, verbatim
from tillworks.sources import filesystem

# Run log file name and template. The placeholders are the row counts after the join and after the threshold filter.
RUN_LOG_NAME = "run.log"
RUN_LOG_FORMAT = (
    "Job ejecutado correctamente.\nFilas procesadas: %d\nFilas filtradas: %d\n"
)

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Limit the part size: CSV files may contain quoted line breaks, so readers cannot split them across tasks.
ROWS_PER_PART = 250_000
ENTRIES_PER_PART = 100_000
# Matches the files that a completed or interrupted write leaves in its output folder.
OUTPUT_FILES_GLOB = "{part-*,.*.crc,_SUCCESS,_temporary,.spark-staging-*,__magic*}"


def validate_output_name(name: object) -> str:
    """Return ``name`` after validating that it is a single path component, to prevent path traversal."""
    if (
        not isinstance(name, str)
        or name in ("", ".", "..")
        or "/" in name
        or "\\" in name
    ):
        raise ValueError(f"Unusable report name: {name!r}")
    return name


def _safe_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, raising if ``path`` contains anything other than previous output."""
    spark = df.sparkSession
    if filesystem.exists(spark, path) and (
        filesystem.is_file(spark, path)
        or filesystem.count_children(spark, path)
        > filesystem.count_children(spark, path, OUTPUT_FILES_GLOB)
    ):
        raise FileExistsError(
            f"{path} holds something other than an earlier output and is left untouched"
        )
    return df.write.mode("overwrite")


def table_sink(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table and return a DataFrame that reads it back."""
    _safe_overwrite_writer(df, path).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(filesystem.escape_glob(path))


def text_sink(lines: DataFrame, path: str) -> str:
    """Write a single string column to a folder of text files and return its path."""
    _safe_overwrite_writer(lines, path).text(path)
    return path


def csv_report_sink(
    df: DataFrame,
    out_dir: str,
    name: str,
    order_by: ColumnNames | None = None,
    single_file: bool = False,
    columns: Sequence[str] | None = None,
) -> str:
    """Write a CSV report to the folder ``out_dir/name`` and return its path. Empty reports still have a header.

    With ``order_by``, rows are sorted across the part files in file name order; ``columns`` may
    omit the sort columns. Each part has at most ``ROWS_PER_PART`` rows, unless ``single_file`` is set,
    which writes one part of any size in a single task.
    """
    path = filesystem.join(out_dir, validate_output_name(name))
    sort_columns = as_list(order_by or [])
    if single_file:
        df = (
            df.repartition(1).sortWithinPartitions(*sort_columns)
            if sort_columns
            else df.repartition(1)
        )
    elif sort_columns:
        df = df.orderBy(*sort_columns)
    writer = _safe_overwrite_writer(df.select(*format_csv_columns(df, columns)), path)
    writer.options(
        **CSV_OPTIONS, maxRecordsPerFile=0 if single_file else ROWS_PER_PART
    ).csv(path)
    return path


def format_csv_columns(
    df: DataFrame, columns: Sequence[str] | None = None
) -> list[Column]:
    """Format columns for CSV output. Formatting dominates a report's cost and only needs to be done once."""
    return [_format_csv_column(df.schema[column]) for column in columns or df.columns]


def _format_csv_column(field: StructField) -> Column:
    """Format a column, writing NaN as null and common magnitudes such as ten million without scientific notation."""
    value = verbatim(field.name)
    if isinstance(field.dataType, TimestampNTZType):
        return value.cast("string").alias(field.name)
    if not isinstance(field.dataType, (DoubleType, FloatType)):
        return value
    text = value.cast("string")
    magnitude = F.abs(value)
    needs_fixed_point = ((magnitude >= 1e7) & (magnitude < 1e16)) | (
        (magnitude >= 1e-4) & (magnitude < 1e-3)
    )
    fixed_point_text = regexp_replace(
        text.cast("decimal(38,21)").cast("string"), r"(?<=\d)0+$", ""
    )
    return (
        when(needs_fixed_point, fixed_point_text)
        .when(~isnan(value), text)
        .alias(field.name)
    )


def run_log_text() -> Column:
    """Build the contents of run.log from the ``run_counts`` columns."""
    return format_string(RUN_LOG_FORMAT, "filas_procesadas", "filas_filtradas")


def run_log_sink(counts: DataFrame, log_dir: str) -> str:
    """Overwrite run.log using the single ``run_counts`` row and return its path."""
    path = filesystem.join(log_dir, RUN_LOG_NAME)
    filesystem.write_text(
        counts.sparkSession, path, counts.select(run_log_text()).first()[0]
    )
    return path


def json_sink(
    df: DataFrame,
    path: str,
    as_mapping: tuple[str, str] | None = None,
    order_by: ColumnNames = (),
) -> str:
    """Write UTF-8 JSON Lines, one object per row, without escaping non-ASCII characters.

    ``as_mapping=(key, value)`` writes a mapping instead, with a layout that depends only on the path. A path ending
    in '.json' gets a single object of any size, streamed to one file. Any other path gets a folder, written in
    parallel, with one object per part file. Entries and parts are sorted by ``order_by``, then by key.
    """
    sort_columns = as_list(order_by)
    if as_mapping is None:
        _safe_overwrite_writer(
            df.orderBy(*sort_columns) if sort_columns else df, path
        ).json(path, ignoreNullFields=False)
    elif str(path).endswith(".json"):
        filesystem.write_bytes(
            df.sparkSession,
            path,
            _merge_json_parts(_serialize_mapping_parts(df, *as_mapping, sort_columns)),
        )
    else:
        _safe_overwrite_writer(
            _serialize_mapping_parts(df, *as_mapping, sort_columns), path
        ).option("maxRecordsPerFile", 1).text(path)
    return path


def _serialize_mapping_parts(
    df: DataFrame, key: str, value: str, sort_columns: list[str]
) -> DataFrame:
    """Serialize a mapping to one or more JSON objects, each with up to roughly ``ENTRIES_PER_PART`` entries."""
    entries = df.select(
        struct(*sort_columns, key).alias("place"), struct(key, value).alias("entry")
    )
    sorted_entries = sort_array(collect_list(struct("place", "entry")))["entry"]
    json_object = to_json(map_from_entries(sorted_entries)).alias("text")
    n_parts = math.ceil(entries.count() / ENTRIES_PER_PART)
    if n_parts <= 1:
        return entries.agg(json_object)
    partitioned = entries.repartitionByRange(n_parts, "place").withColumn(
        "part", spark_partition_id()
    )
    return partitioned.groupBy("part").agg(json_object).orderBy("part").select("text")


def _merge_json_parts(parts: DataFrame) -> Iterator[bytes]:
    for index, (text,) in enumerate(parts.toLocalIterator()):
        yield (("," if index else "{") + text[1:-1]).encode()
    yield b"}\n"
