"""Build and publish the threshold report: sales that meet the threshold, joined to their customers."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count_if, lit, struct
from pyspark.sql.types import NumericType

from tillworks.functions.amounts import DEFAULT_THRESHOLD, meets_threshold
from tillworks.functions.columns import verbatim
from tillworks.functions.text import empty_as_null
from tillworks.operators.joins import (
    bucket_columns,
    inner_join,
    join_multiplicity,
    require_columns,
)
from tillworks.operators.selection import filter_by_threshold
from tillworks.scratch import run_in_parallel, materialize
from tillworks.sources import deliveries, filesystem
from tillworks.sources.deliveries import CUSTOMER_FIELDS, SALE_FIELDS
from tillworks.sources.folders import read_folder
from tillworks.sources.inference import infer_csv_records, infer_json_records
from tillworks.sources.parameters import ReportParameters, load_parameters
from tillworks.sources.sinks import (
    validate_output_name,
    csv_report_sink,
    run_log_sink,
    table_sink,
)
from tillworks.sources.tables import create_literal_df

REPORT_COLUMNS = [*SALE_FIELDS, *CUSTOMER_FIELDS]
COUNTS_SCHEMA = "filas_procesadas bigint, filas_filtradas bigint"


@dataclass(frozen=True)
class ReportFolders:
    """Output folders for the report, the run log and quarantined records."""

    reports: str
    logs: str
    quarantine: str

    @classmethod
    def under(cls, out_dir: str) -> "ReportFolders":
        """Build the three output paths as subfolders of ``out_dir``."""
        return cls(
            *[
                filesystem.join(out_dir, name)
                for name in ("reports", "logs", "quarantine")
            ]
        )


def build_sales_report(
    sales: DataFrame,
    customers: DataFrame,
    params: ReportParameters = ReportParameters(),
) -> DataFrame:
    """Filter sales by the threshold and inner join them to customers on ``cliente_id``.

    The join is null-safe, keeps duplicate rows and preserves all columns from both sides.
    """
    require_columns(sales, "monto")
    if not isinstance(sales.schema["monto"].dataType, NumericType):
        raise TypeError(
            f"monto must be a number, not {sales.schema['monto'].dataType.simpleString()}"
        )
    return inner_join(
        filter_by_threshold(sales, "monto", params.threshold),
        customers,
        "cliente_id",
        "id",
    )


def count_joined_rows(
    sales: DataFrame, customers: DataFrame, thresholds: list[float]
) -> DataFrame:
    """Return one row with the joined row count (``n_pairs``) and the count at each threshold (``n_kept``).

    Per-customer sales counts are multiplied by the number of matching customer rows to avoid a row-level join.
    """
    count_exprs = {
        f"kept_{i}": count_if(meets_threshold("monto", threshold))
        for i, threshold in enumerate(thresholds)
    }
    per_customer = sales.groupBy("cliente_id", *bucket_columns(sales)).agg(
        F.count("*").alias("n_sales"),
        *[count.alias(name) for name, count in count_exprs.items()],
    )

    def weighted_total(name: str) -> Column:
        return coalesce(F.sum(col(name) * col("n_matches")), lit(0))

    weighted = join_multiplicity(per_customer, customers, "cliente_id", "id")
    return weighted.agg(
        weighted_total("n_sales").alias("n_pairs"),
        array(*map(weighted_total, count_exprs)).alias("n_kept"),
    )


def compute_report_counts(
    sales: DataFrame, customers: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Eagerly compute the joined and filtered row counts for the run log and return them as one row."""
    n_joined, (n_filtered,) = count_joined_rows(sales, customers, [threshold]).first()
    return create_literal_df(
        sales.sparkSession, [(n_joined, n_filtered)], COUNTS_SCHEMA
    )


def nullify_empty_strings(report: DataFrame) -> DataFrame:
    """Replace empty strings with null to match the CSV output, where the two are indistinguishable."""
    string_columns = [name for name, dtype in report.dtypes if dtype == "string"]
    return report.withColumns(
        {name: empty_as_null(verbatim(name)) for name in string_columns}
    )


def publish_report(
    sales: DataFrame,
    customers: DataFrame,
    params: ReportParameters,
    folders: ReportFolders,
    single_file_order_by: Sequence[str] = (),
) -> DataFrame:
    """Write the report and return its rows. The run log is written only after the report succeeds.

    If ``single_file_order_by`` is set, write a single file sorted by those columns and omit them from the output.
    """
    validate_output_name(params.report_name)
    require_columns(sales, "monto")
    report = build_sales_report(sales, customers, params)

    def write_report() -> DataFrame:
        materialized_df = materialize(report)
        output_df = materialized_df.drop(*single_file_order_by)
        csv_report_sink(
            materialized_df,
            folders.reports,
            params.report_name,
            single_file_order_by,
            bool(single_file_order_by),
            output_df.columns,
        )
        return nullify_empty_strings(output_df)

    published_report, counts = run_in_parallel(
        sales.sparkSession,
        write_report,
        lambda: compute_report_counts(sales, customers, params.threshold),
    )
    run_log_sink(counts, folders.logs)
    return published_report


def run_report_from_files(
    spark: SparkSession,
    params_path: str,
    customers_dir: str,
    sales_dir: str,
    folders: ReportFolders,
    infer_schema: bool = False,
    single_file: bool = False,
) -> DataFrame:
    """Run the daily job on YAML parameters, customer CSV and sales JSON, writing the report, run log and quarantine.

    With ``infer_schema``, types are inferred and extra fields from either input are included in the report.
    With ``single_file``, a single task writes the report in input record order.
    """
    params = load_parameters(spark, params_path)
    customer_files = read_folder(spark, customers_dir)
    sales_files = read_folder(spark, sales_dir)
    customers, sales = run_in_parallel(
        spark,
        lambda: materialize(_parse_customer_records(customer_files, infer_schema)),
        lambda: materialize(_parse_sale_records(sales_files, infer_schema)),
    )
    invalid_customers = deliveries.get_quarantined_records(customers).select(
        lit("clientes").alias("kind"), "*"
    )
    invalid_sales = deliveries.get_quarantined_records(sales).select(
        lit("ventas").alias("kind"), "*"
    )

    position_columns = (
        [struct("file_name", "pos").alias("_place")] if single_file else []
    )
    valid_sales = deliveries.get_valid_records(sales).select(
        "record.*", *position_columns
    )
    valid_customers = deliveries.get_valid_records(customers).select(
        "record.*", *position_columns
    )
    single_file_order_by = ["_place_x", "_place_y"] if single_file else []
    published_report, _ = run_in_parallel(
        spark,
        lambda: publish_report(
            valid_sales, valid_customers, params, folders, single_file_order_by
        ),
        lambda: table_sink(
            invalid_customers.unionByName(invalid_sales), folders.quarantine
        ),
    )
    return published_report


def _parse_customer_records(files: DataFrame, infer_schema: bool) -> DataFrame:
    if infer_schema:
        return infer_csv_records(files, required=["id"])
    return (
        deliveries.csv_records(files)
        .withColumn("record", struct(*CUSTOMER_FIELDS))
        .drop(*CUSTOMER_FIELDS)
    )


def _parse_sale_records(files: DataFrame, infer_schema: bool) -> DataFrame:
    if infer_schema:
        return infer_json_records(
            files, required=["cliente_id", "monto"], first=list(SALE_FIELDS)
        )
    return (
        deliveries.json_records(files)
        .withColumn("record", struct(*SALE_FIELDS))
        .drop(*SALE_FIELDS)
    )
