"""Streaming jobs over sales records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from tillworks.functions.amounts import DEFAULT_THRESHOLD, apply_discount
from tillworks.plans.sales.editions import SALE_KEY
from tillworks.plans.sales.maintenance import STORED_REPORT_SCHEMA
from tillworks.plans.sales.report import (
    COUNTS_SCHEMA,
    compute_report_counts,
    build_sales_report,
)
from tillworks.plans.sales.summaries import compute_daily_counts
from tillworks.scratch import run_in_parallel
from tillworks.sources import filesystem
from tillworks.sources.parameters import ReportParameters
from tillworks.sources.sinks import run_log_sink
from tillworks.streaming.jobs import StreamJob, force_state_commit


class ReportStream(StreamJob):
    """Appends to the threshold report as sales arrive, and keeps the run log's counts current."""

    def __init__(
        self, customers: DataFrame, store_dir: str, threshold: float = DEFAULT_THRESHOLD
    ):
        super().__init__(customers.sparkSession, store_dir)
        self.customers = customers
        self.params = ReportParameters(threshold)
        self.report = self.table("report", STORED_REPORT_SCHEMA)
        self.counts = self.table("counts", COUNTS_SCHEMA)

    def on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the micro-batch's report rows, then update the running totals and the run log."""
        _, batch_counts = run_in_parallel(
            self.spark,
            lambda: self.report.append(
                build_sales_report(batch_df, self.customers, self.params), batch_id
            ),
            lambda: compute_report_counts(
                batch_df, self.customers, self.params.threshold
            ),
        )
        combined_counts = self.counts.read(as_of=batch_id - 1).unionByName(batch_counts)
        self.counts.replace(
            combined_counts.agg(
                *[F.sum(name).alias(name) for name in batch_counts.columns]
            ),
            batch_id,
        )
        run_log_sink(self.counts.read(), filesystem.join(self.store_dir, "logs"))

    def read(self) -> DataFrame:
        """Return the report rows, including each sale's ``lote`` and ``pos``."""
        return self.report.read()


class DailyCountsStream(StreamJob):
    """Maintains counts and the reported amount per sale date. Late sales update the totals for their sale date."""

    def __init__(
        self, customers: DataFrame, store_dir: str, threshold: float = DEFAULT_THRESHOLD
    ):
        super().__init__(customers.sparkSession, store_dir)
        self.customers = customers
        self.threshold = threshold
        self.days = self.table(
            "days", f"sale_date date, {COUNTS_SCHEMA}, kept_monto double"
        )

    def on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Add the batch totals to the previous version and overwrite the table, which has only one row per day."""
        batch_counts = compute_daily_counts(batch_df, self.customers, self.threshold)
        by_date = (
            self.days.read(as_of=batch_id - 1)
            .unionByName(batch_counts)
            .groupBy("sale_date")
        )
        self.days.replace(
            by_date.agg(
                *[F.sum(name).alias(name) for name in batch_counts.columns[1:]]
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return the daily totals, one row per sale date."""
        return self.days.read()


class DedupStream(StreamJob):
    """Deduplicates sales with no time limit and appends each distinct sale with its discounted amount."""

    def __init__(self, spark: SparkSession, store_dir: str):
        super().__init__(spark, store_dir)
        schema = "cliente_id bigint, producto string, monto double, fecha timestamp_ntz, monto_final double"
        self.sales = self.table("sales", schema)

    def transform(self, sales: DataFrame) -> DataFrame:
        """Deduplicate with an aggregation, which, unlike dropDuplicates, combines duplicates before the shuffle.

        In a stream, ``current_timestamp`` is the micro-batch timestamp. A sale is new if seen in only one batch.
        """
        timestamped = sales.withColumn("batch_ts", current_timestamp())
        deduplicated = timestamped.groupBy(*SALE_KEY).agg(
            (F.min("batch_ts") == F.max("batch_ts")).alias("is_new")
        )
        return deduplicated.filter("is_new").select(
            *SALE_KEY, apply_discount("monto").alias("monto_final")
        )

    def on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the sales first seen in this micro-batch."""
        if not self.sales.append(batch_df, batch_id):
            force_state_commit(batch_df)

    def read(self) -> DataFrame:
        """Return all distinct sales processed so far."""
        return self.sales.read()
