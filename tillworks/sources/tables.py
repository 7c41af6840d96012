"""Schemas and readers for the shop's tables, each a Parquet file or folder named TABLE.parquet in one data folder."""

import json
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import ArrayType, StructType

from tillworks.sources import filesystem

FILES_SCHEMA = "file_name string, body string"
_LOG_TARGET = "struct<destination: string, path: string>"

SCHEMAS = {
    "ventas": "cliente_id bigint, producto string, monto double, fecha timestamp_ntz, lote bigint, pos bigint",
    "clientes": "id bigint, nombre string, edad bigint, fecha timestamp_ntz",
    "listing_pages": """
        page_no bigint, page_token string,
        jobs array<struct<job_id: bigint, name: string, settings: struct<name: string>>>,
        next_page_token string, has_more boolean""",
    "run_launches": "run_id bigint, job_id bigint, name string, mapping_file string, launched_ts timestamp_ntz",
    "run_polls": f"""
        run_id bigint, seq bigint, ts timestamp_ntz,
        state struct<life_cycle_state: string, result_state: string>,
        run_page_url string, cluster_instance struct<cluster_id: string>,
        cluster_spec struct<new_cluster: struct<cluster_log_conf: struct<
            dbfs: {_LOG_TARGET}, s3: {_LOG_TARGET}, volumes: {_LOG_TARGET}>>>""",
    "log_chunks": "cluster_id string, stream string, seq bigint, ts timestamp_ntz, data string",
    "run_outputs": "run_id bigint, body string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table or packed folder in ``data_dir``."""
    return filesystem.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        filesystem.escape_glob(table_path(data_dir, name))
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_table_all_columns(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its stored schema, for jobs that pass unknown columns through."""
    return spark.read.parquet(filesystem.escape_glob(table_path(data_dir, name)))


def file_stream(spark: SparkSession, max_files: int | None = None) -> DataStreamReader:
    """Create a stream reader limited to ``max_files`` files per micro-batch.

    Overrides ``maxFileAge`` because Spark's default ignores files more than a week older than the newest file.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader


def stream_parquet(
    spark: SparkSession, path: str, schema: str, max_files: int | None = None
) -> DataFrame:
    """Stream a Parquet file or folder, which need not exist yet. ``max_files`` limits the files per micro-batch."""
    return file_stream(spark, max_files).schema(schema).parquet(to_exact_glob(path))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files: int | None = None
) -> DataFrame:
    """Stream a table's files as they are added, using its declared schema."""
    return stream_parquet(spark, table_path(data_dir, name), SCHEMAS[name], max_files)


def to_exact_glob(path: str) -> str:
    """Return a glob matching only ``path``. Streaming reads fail on a missing path, but wait for a glob to match."""
    parent, slash, name = filesystem.escape_glob(str(path).rstrip("/")).rpartition("/")
    return parent + slash + "{" + name.replace(",", r"\,") + "}"


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of settings or totals, as a query plan literal that needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(struct_type.names, row)) for row in rows], default=datetime.isoformat
    )
    df = spark.range(1, numPartitions=1).select(
        inline(from_json(lit(rows_json), ArrayType(struct_type)))
    )
    return df if rows else df.limit(0)
