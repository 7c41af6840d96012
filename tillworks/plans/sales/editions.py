"""Variants of the threshold report: one per parameter file, sorted by arrival order, and deduplicated."""

from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from tillworks.functions.amounts import DEFAULT_THRESHOLD, apply_discount
from tillworks.operators.joins import colocate, skewed_join
from tillworks.operators.ordered import sort_with_row_number
from tillworks.operators.selection import filter_by_threshold
from tillworks.plans.sales.customers import current_customers
from tillworks.plans.sales.report import (
    COUNTS_SCHEMA,
    REPORT_COLUMNS,
    ReportFolders,
    nullify_empty_strings,
    count_joined_rows,
    build_sales_report,
)
from tillworks.scratch import run_in_parallel, materialize, scratch_scope
from tillworks.sources import filesystem
from tillworks.sources.deliveries import CUSTOMER_FIELDS, SALE_FIELDS
from tillworks.sources.parameters import ReportParameters, read_all_parameters
from tillworks.sources.sinks import csv_report_sink, run_log_sink, table_sink
from tillworks.sources.tables import create_literal_df

# Deduplication key: rows that match on these columns are the same sale, regardless of batch. The most selective
# column comes first, because Spark sorts by the leading column when it groups or joins on this key.
SALE_KEY = ["fecha", "cliente_id", "producto", "monto"]
ARRIVAL_ORDER = ["lote", "pos", "nombre", "edad"]
CONFIG_SCHEMA = f"file_name string, is_valid boolean, umbral_monto double, reporte_nombre string, {COUNTS_SCHEMA}"


def write_report_per_config(
    param_files: DataFrame, sales: DataFrame, customers: DataFrame, out_dir: str
) -> DataFrame:
    """Write a report and run log for every valid parameter file, and return one summary row per file."""
    configs = read_all_parameters(param_files)
    valid_configs = {name: params for name, params in configs.items() if params}
    rejected_rows = [(name, False) for name in configs if name not in valid_configs]
    published_rows = []
    if valid_configs:
        with scratch_scope(sales.sparkSession):
            published_rows = _publish_reports(valid_configs, sales, customers, out_dir)
    return create_literal_df(
        sales.sparkSession, rejected_rows + published_rows, CONFIG_SCHEMA
    )


def _publish_reports(
    configs: dict[str, ReportParameters],
    sales: DataFrame,
    customers: DataFrame,
    out_dir: str,
) -> list[tuple]:
    """Publish each report. The tables are co-located by customer once, so report and count joins avoid a shuffle."""
    spark = sales.sparkSession
    thresholds = sorted({params.threshold for params in configs.values()})
    sales, customers = colocate(sales, customers, "cliente_id", "id")
    base_report = build_sales_report(sales, customers, ReportParameters(thresholds[0]))
    n_joined, n_kept = count_joined_rows(sales, customers, thresholds).first()

    def publish(name: str, params: ReportParameters) -> tuple:
        folders = config_folders(out_dir, name)
        report = filter_by_threshold(base_report, "monto", params.threshold)
        counts = n_joined, n_kept[thresholds.index(params.threshold)]
        csv_report_sink(report, folders.reports, params.report_name)
        run_log_sink(create_literal_df(spark, [counts], COUNTS_SCHEMA), folders.logs)
        return name, True, params.threshold, params.report_name, *counts

    return run_in_parallel(
        spark, *[partial(publish, name, params) for name, params in configs.items()]
    )


def config_folders(out_dir: str, param_file: str) -> ReportFolders:
    """Return output folders specific to a parameter file, since two files may use the same report name."""
    return ReportFolders.under(
        filesystem.join(out_dir, "config-" + quote(param_file, safe=""))
    )


def export_ordered_report(
    sales: DataFrame,
    customers: DataFrame,
    report_dir: str,
    params: ReportParameters = ReportParameters(),
    single_file: bool = False,
) -> DataFrame:
    """Export the report sorted by arrival order, and return it with ``row_no``."""
    report = build_sales_report(
        sales.select("lote", "pos", *SALE_FIELDS),
        customers.select(*CUSTOMER_FIELDS),
        params,
    )
    sorted_report = sort_with_row_number(
        nullify_empty_strings(report), ARRIVAL_ORDER, "row_no"
    )
    # The rows are already sorted. They only need sorting again when merged into a single file.
    order_by = "row_no" if single_file else None
    csv_report_sink(
        sorted_report,
        report_dir,
        params.report_name,
        order_by,
        single_file,
        REPORT_COLUMNS,
    )
    return sorted_report.select("row_no", *REPORT_COLUMNS)


def write_clean_report(
    sales: DataFrame,
    customers: DataFrame,
    out_dir: str,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Write and return a report of deduplicated, discounted sales joined to each customer's latest record.

    Sales that meet the threshold but are excluded from the ``report`` table go to two other tables:
    ``no_customer`` for unmatched sales, and ``repeats`` with the duplicates dropped per batch and position.
    """
    qualifying = filter_by_threshold(sales, "monto", threshold).select(
        "lote", "pos", *SALE_KEY
    )
    deduplicated = qualifying.groupBy(*SALE_KEY).agg(
        F.min(struct("lote", "pos")).alias("first"), count("*").alias("n_copies")
    )
    latest_customers = current_customers(customers).withColumn("cliente_id", col("id"))
    joined = materialize(
        skewed_join(
            deduplicated, latest_customers, "cliente_id", "left", sample_from=sales
        )
    )

    columns = ["first.lote", "first.pos", "cliente_id", "producto", "fecha", "monto"]
    has_customer = col("id").isNotNull()
    report = joined.filter(has_customer).select(
        *columns, apply_discount("monto").alias("monto_final"), "nombre", "edad"
    )
    written_report, _, _ = run_in_parallel(
        sales.sparkSession,
        lambda: table_sink(report, filesystem.join(out_dir, "report")),
        lambda: table_sink(
            joined.filter(~has_customer).select(*columns),
            filesystem.join(out_dir, "no_customer"),
        ),
        lambda: table_sink(
            _dropped_duplicates(qualifying, joined), filesystem.join(out_dir, "repeats")
        ),
    )
    return written_report


def _dropped_duplicates(sales: DataFrame, deduplicated: DataFrame) -> DataFrame:
    """Return each duplicated sale with the number of rows dropped at each batch and position."""
    # Materializing the few duplicated sales gives Spark their size, so it may broadcast them and avoid a shuffle.
    duplicates = materialize(
        deduplicated.filter(col("n_copies") > 1).select(*SALE_KEY, "first")
    )
    counts = (
        skewed_join(sales, duplicates, SALE_KEY, match_nulls=True)
        .groupBy(*sales.columns, "first")
        .count()
    )
    is_first_occurrence = struct("lote", "pos") == col("first")
    dropped = counts.select(
        *sales.columns,
        (col("count") - is_first_occurrence.cast("int")).alias("n_dropped"),
    )
    return dropped.filter(col("n_dropped") > 0)
