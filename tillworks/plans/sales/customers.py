"""Deduplicate and upsert customer records from the loaded table and from delivered files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when

from tillworks.operators.keyed import latest_by_key, upsert
from tillworks.scratch import run_in_parallel, materialize
from tillworks.sources import deliveries, filesystem
from tillworks.sources.deliveries import CUSTOMER_FIELDS
from tillworks.sources.sinks import table_sink
from tillworks.sources.versioned import VersionedTable

CUSTOMER_SCHEMA = "id bigint, nombre string, edad bigint"


def current_customers(customers: DataFrame) -> DataFrame:
    """Return the latest record for each id. Name and age break ties, so the result is deterministic."""
    with_id = customers.filter(col("id").isNotNull())
    latest = with_id.groupBy("id").agg(
        F.max(struct("fecha", "nombre", "edad")).alias("latest")
    )
    return latest.select("id", "latest.nombre", "latest.edad")


def delivered_customers(records: DataFrame) -> DataFrame:
    """Return the latest valid record for each id, ordering by file name and then by position in the file."""
    with_id = deliveries.get_valid_records(records).filter(col("id").isNotNull())
    return latest_by_key(with_id, "id", ["file_name", "pos"]).select(*CUSTOMER_FIELDS)


def customer_table(customers: DataFrame, store_dir: str) -> VersionedTable:
    """Open the versioned customer table, initializing it from ``customers`` on first use."""
    table = VersionedTable(
        customers.sparkSession,
        filesystem.join(store_dir, "customers"),
        CUSTOMER_SCHEMA,
        "id",
    )
    table.replace(current_customers(customers), version=0)
    return table


def upsert_customers(
    customers: DataFrame, files: DataFrame, store_dir: str
) -> DataFrame:
    """Upsert delivered files into the customer table, and return each customer with its ``action``.

    An incoming record replaces the whole customer row, and nothing is deleted. Invalid records and those
    without an id are written to the ``quarantine`` table.
    """
    spark = customers.sparkSession
    table, records = run_in_parallel(
        spark,
        lambda: customer_table(customers, store_dir),
        lambda: materialize(deliveries.csv_records(files)),
    )
    no_id_reason = when(deliveries.is_valid_record() & col("id").isNull(), "no id")
    rejected = deliveries.get_quarantined_records(
        records.withColumn("reason", coalesce("reason", no_id_reason))
    )
    updates = delivered_customers(records)
    merged = upsert(table.read(), updates, "id")
    run_in_parallel(
        spark,
        lambda: table_sink(rejected, filesystem.join(store_dir, "quarantine")),
        lambda: table.upsert(updates),
    )
    return merged
