"""Validate delivered files and load them into typed tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    try_variant_get,
    when,
)

from tillworks.functions.json_values import json_type
from tillworks.scratch import run_in_parallel, materialize
from tillworks.sources import deliveries, filesystem
from tillworks.sources.sinks import table_sink
from tillworks.sources.versioned import VersionedTable


def load_customers(files: DataFrame, out_dir: str) -> DataFrame:
    """Load customer CSV files into the ``customers`` and ``quarantine`` tables, and return ``customers``."""
    records = materialize(deliveries.csv_records(files))
    customers, _ = run_in_parallel(
        files.sparkSession,
        lambda: table_sink(
            deliveries.get_valid_records(records).drop("pos"),
            filesystem.join(out_dir, "customers"),
        ),
        lambda: table_sink(
            deliveries.get_quarantined_records(records),
            filesystem.join(out_dir, "quarantine"),
        ),
    )
    return customers


class SalesLoader:
    """Appends delivered JSON files to a typed sales table, loading each file exactly once.

    Each load first checkpoints its file names. If it is interrupted after that, the next load resumes it with
    exactly those files before looking for new ones.
    """

    def __init__(self, spark: SparkSession, store_dir: str):
        def open_table(name: str, schema: str) -> VersionedTable:
            return VersionedTable(spark, filesystem.join(store_dir, name), schema)

        self.claimed = open_table("files", "file_name string")
        self.quarantine = open_table(
            "quarantine", "file_name string, pos bigint, reason string, raw string"
        )
        self.sales = open_table(
            "sales",
            "file_name string, pos bigint, cliente_id bigint, producto string, monto double",
        )

    def load(self, files: DataFrame) -> DataFrame:
        """Load any new files, and return the full sales table."""
        version = self.claimed.last_version()
        if version > self.sales.last_version():
            self._write(self._claimed_in(version, files), version)
        new_files = files.select("file_name").join(
            self.claimed.read(), "file_name", "left_anti"
        )
        if not new_files.isEmpty():
            version += 1
            self.claimed.append(new_files, version)
            # The initial load includes every file, so skip the semi join, which could shuffle all file contents.
            self._write(
                files if version == 0 else self._claimed_in(version, files), version
            )
        return self.sales.read()

    def _claimed_in(self, version: int, files: DataFrame) -> DataFrame:
        return files.join(self.claimed.written_in(version), "file_name", "left_semi")

    def _write(self, files: DataFrame, version: int) -> None:
        """Append quarantined records first and sales last, so the sales version marks the load as committed."""
        records = materialize(deliveries.json_records(files))
        self.quarantine.append(deliveries.get_quarantined_records(records), version)
        self.sales.append(deliveries.get_valid_records(records), version)


def check_deliveries(customer_files: DataFrame, sales_files: DataFrame) -> DataFrame:
    """Return each file's status (rejected, empty, dirty or clean) and its valid and invalid record counts."""
    is_record = col("pos").isNotNull()
    n_valid = count_if(deliveries.is_valid_record())
    n_invalid = count_if(is_record & col("reason").isNotNull())
    status = (
        when(bool_or(~is_record & col("reason").isNotNull()), "rejected")
        .when(n_invalid > 0, "dirty")
        .when(n_valid > 0, "clean")
        .otherwise("empty")
    )

    def summarize_files(kind: str, records: DataFrame) -> DataFrame:
        per_file = records.groupBy("file_name").agg(
            status.alias("status"), n_valid.alias("n_good"), n_invalid.alias("n_bad")
        )
        return per_file.select(lit(kind).alias("kind"), "*")

    customer_summary = summarize_files(
        "clientes", deliveries.csv_records(customer_files)
    )
    return customer_summary.unionByName(
        summarize_files("ventas", deliveries.json_records(sales_files))
    )


def detect_schema_drift(
    files: DataFrame, schema: Mapping[str, str] = deliveries.SALE_FIELDS
) -> DataFrame:
    """Profile the objects in JSON array files: one row per field and JSON type, with how often and where it occurs.

    A single unexpected field or type changes the columns of a report with an inferred schema. The ``status`` is
    ``expected``, ``mistyped``, or ``extra`` for a field that is not in ``schema``.
    """
    fields = try_variant_get("element", "$", "map<string,variant>")
    values = deliveries.split_json_files(files).select(
        "file_name", explode(fields).alias("field", "value")
    )
    field_stats = values.groupBy("field", json_type("value").alias("json_type")).agg(
        count("*").alias("n_values"),
        count_distinct("file_name").alias("n_files"),
        F.min("file_name").alias("first_file"),
        F.max("file_name").alias("last_file"),
    )

    def check_type(dtype: str) -> Column:
        return when(
            col("json_type").isin("null", *deliveries.JSON_TYPES[dtype]), "expected"
        ).otherwise("mistyped")

    type_checks = [
        when(col("field") == name, check_type(dtype)) for name, dtype in schema.items()
    ]
    status = coalesce(*type_checks, lit("extra")).alias("status")
    return field_stats.select(
        "field", "json_type", status, "n_values", "n_files", "first_file", "last_file"
    )
