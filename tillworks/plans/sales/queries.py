"""Entry points for the sales jobs. Each reads from ``data_dir`` and writes any output under ``out_dir``."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.amounts import apply_discount, meets_threshold
from tillworks.operators.joins import inner_join, join_multiplicity
from tillworks.operators.selection import run_counts, filter_by_threshold
from tillworks.plans.sales import (
    audits,
    customers,
    editions,
    estimates,
    loads,
    maintenance,
    report,
    summaries,
)
from tillworks.plans.sales.report import ReportFolders
from tillworks.scratch import resolve_output_dir
from tillworks.sources import filesystem
from tillworks.sources.folders import read_packed
from tillworks.sources.parameters import load_parameters
from tillworks.sources.scans import csv_scan
from tillworks.sources.sinks import (
    csv_report_sink,
    run_log_sink,
    run_log_text,
    table_sink,
)
from tillworks.sources.tables import (
    read_table,
    read_tables,
    read_table_all_columns,
    table_path,
)

INCREMENTS_PER_BACKLOG = 3


def _read_sales_and_customers(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "ventas", "clientes")


def _read_sales_and_customers_all_columns(
    spark: SparkSession, data_dir: str
) -> list[DataFrame]:
    return [
        read_table_all_columns(spark, data_dir, name) for name in ("ventas", "clientes")
    ]


def _get_input_folders(data_dir: str) -> list[str]:
    return [
        table_path(data_dir, name)
        for name in ("param_files", "clientes_files", "ventas_files")
    ]


def _get_report_folders(spark: SparkSession, out_dir: str | None) -> ReportFolders:
    return ReportFolders.under(resolve_output_dir(spark, out_dir))


def sales_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the threshold report from the sales and customer tables as CSV, then write the run log."""
    params = load_parameters(spark, table_path(data_dir, "param_files"))
    return report.publish_report(
        *_read_sales_and_customers_all_columns(spark, data_dir),
        params,
        _get_report_folders(spark, out_dir)
    )


def sales_report_from_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the report directly from raw input files and quarantine invalid records."""
    return report.run_report_from_files(
        spark, *_get_input_folders(data_dir), _get_report_folders(spark, out_dir)
    )


def sales_report_inferred_schema(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the report from raw input files using schema inference, preserving any extra fields."""
    folders = _get_report_folders(spark, out_dir)
    return report.run_report_from_files(
        spark, *_get_input_folders(data_dir), folders, infer_schema=True
    )


def sales_report_per_config(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate every parameter file and write a report and run log for each valid one."""
    configs = read_packed(spark, data_dir, "param_files")
    return editions.write_report_per_config(
        configs,
        *_read_sales_and_customers_all_columns(spark, data_dir),
        resolve_output_dir(spark, out_dir)
    )


def sales_report_in_order(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Export the report with sales sorted in arrival order."""
    folder = _get_report_folders(spark, out_dir).reports
    return editions.export_ordered_report(
        *_read_sales_and_customers(spark, data_dir), folder, single_file=single_file
    )


def sales_report_clean(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the report from deduplicated sales and customers, with the discount applied."""
    return editions.write_clean_report(
        *_read_sales_and_customers(spark, data_dir), resolve_output_dir(spark, out_dir)
    )


def sales_report_incremental(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append unprocessed deliveries to the stored report and return its ledger."""
    stored_report = maintenance.IncrementalReport(
        spark, resolve_output_dir(spark, out_dir)
    )
    stored_report.extend(
        *_read_sales_and_customers(spark, data_dir), INCREMENTS_PER_BACKLOG
    )
    return stored_report.ledger()


def sales_report_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh the stored report from incoming customer files and return the changed rows."""
    stored_report = maintenance.RefreshedReport(
        *_read_sales_and_customers(spark, data_dir), resolve_output_dir(spark, out_dir)
    )
    return stored_report.refresh(read_packed(spark, data_dir, "clientes_files"))


def sales_run_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the joined and filtered row counts to run.log without writing the report."""
    counts = report.compute_report_counts(*_read_sales_and_customers(spark, data_dir))
    run_log_sink(counts, _get_report_folders(spark, out_dir).logs)
    return counts.withColumn("log_text", run_log_text())


def sales_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every sale with its net amount after the discount."""
    sales = read_table(spark, data_dir, "ventas")
    return sales.select(
        "lote",
        "pos",
        "cliente_id",
        "producto",
        "monto",
        apply_discount("monto").alias("monto_final"),
    )


def discounted_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the sales whose amount is reduced by the discount."""
    return sales_discount(spark, data_dir).filter("monto_final < monto")


def sales_at_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales that meet the threshold, including those with no matching customer."""
    return filter_by_threshold(read_table(spark, data_dir, "ventas"), "monto")


def sales_with_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join sales to customers without filtering by amount."""
    return inner_join(*_read_sales_and_customers(spark, data_dir), "cliente_id", "id")


def joined_and_kept_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the joined rows before and after the threshold filter."""
    sales, customers_df = _read_sales_and_customers(spark, data_dir)
    per_customer = sales.groupBy(
        "cliente_id", meets_threshold("monto").alias("is_kept")
    ).count()
    weighted = join_multiplicity(per_customer, customers_df, "cliente_id", "id")
    return run_counts(
        weighted, weighted["is_kept"], weighted["count"] * weighted["n_matches"]
    )


def sales_csv_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export all sales as CSV and read the output back."""
    sales = read_table(spark, data_dir, "ventas")
    path = csv_report_sink(
        sales, _get_report_folders(spark, out_dir).reports, "ventas.csv"
    )
    return csv_scan(spark, filesystem.escape_glob(path), sales.schema, multi_line=True)


def written_run_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write run.log and read it back as one row per line."""
    counts = report.compute_report_counts(*_read_sales_and_customers(spark, data_dir))
    path = run_log_sink(counts, _get_report_folders(spark, out_dir).logs)
    return spark.read.text(filesystem.escape_glob(path)).toDF("line")


def customers_csv_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load incoming customer files into a typed table and quarantine invalid records."""
    return loads.load_customers(
        read_packed(spark, data_dir, "clientes_files"),
        resolve_output_dir(spark, out_dir),
    )


def sales_json_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append each incoming sales file to a typed table exactly once and quarantine invalid records."""
    return loads.SalesLoader(spark, resolve_output_dir(spark, out_dir)).load(
        read_packed(spark, data_dir, "ventas_files")
    )


def delivery_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each incoming file and report whether it can be loaded."""
    return loads.check_deliveries(
        *[
            read_packed(spark, data_dir, name)
            for name in ("clientes_files", "ventas_files")
        ]
    )


def delivery_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each field and type in the incoming sales files, with the first and last file it appears in."""
    return loads.detect_schema_drift(read_packed(spark, data_dir, "ventas_files"))


def customers_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert incoming customer files into the stored customers by id."""
    existing_customers = read_table(spark, data_dir, "clientes")
    files = read_packed(spark, data_dir, "clientes_files")
    return customers.upsert_customers(
        existing_customers, files, resolve_output_dir(spark, out_dir)
    )


def sales_report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile sales with the report by day, counting reported sales and exclusions by reason."""
    return audits.reconcile_sales(*_read_sales_and_customers(spark, data_dir))


def orphan_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unmatched customer ids and the sales amount excluded from the report for each."""
    return audits.orphan_sales(*_read_sales_and_customers(spark, data_dir))


def duplicate_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate customer ids and how much their join fan-out inflates the report."""
    return audits.duplicate_customer_ids(*_read_sales_and_customers(spark, data_dir))


def delivery_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new sales, redelivered sales and duplicate rows in each delivery."""
    return audits.delivery_duplicates(read_table(spark, data_dir, "ventas"))


def sales_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales by arrival delay in days, to show how long a daily report stays incomplete."""
    return audits.late_arriving_sales(read_table(spark, data_dir, "ventas"))


def threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute report totals for each candidate threshold."""
    return summaries.compute_threshold_sensitivity(
        *_read_sales_and_customers(spark, data_dir)
    )


def discount_cost_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the discount cost per product for reported sales."""
    return summaries.compute_discount_cost_by_product(
        *_read_sales_and_customers(spark, data_dir)
    )


def customer_report_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals per customer, before and after the discount."""
    return summaries.compute_customer_totals(
        *_read_sales_and_customers(spark, data_dir)
    )


def report_by_product_and_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the report by product and age band, with subtotals."""
    return summaries.summarize_by_product_and_age(
        *_read_sales_and_customers(spark, data_dir)
    )


def top_customers_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by spend for each product."""
    return summaries.get_top_customers_per_product(
        *_read_sales_and_customers(spark, data_dir)
    )


def approx_buyers_per_product(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store daily buyer sketches and use them to estimate distinct buyers per product."""
    sketches = estimates.daily_buyer_sketches(read_table(spark, data_dir, "ventas"))
    stored_sketches = table_sink(
        sketches, filesystem.join(resolve_output_dir(spark, out_dir), "buyer_sketches")
    )
    return estimates.buyers_per_product(stored_sketches)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sale amount percentiles per product."""
    return estimates.amount_quantiles(read_table(spark, data_dir, "ventas"))


def approx_frequent_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent (customer, product) pairs in the sales table."""
    return estimates.get_frequent_purchases(read_table(spark, data_dir, "ventas"))
