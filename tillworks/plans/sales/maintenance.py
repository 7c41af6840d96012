"""Update a stored report incrementally as sales or customers arrive, without a full rebuild.

Both jobs write a record of the pending change ahead of applying it under the same version number. After
an interruption, the next run completes that version before starting another.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile_approx, struct, when

from tillworks.functions.amounts import DEFAULT_THRESHOLD, meets_threshold
from tillworks.operators.joins import skewed_join
from tillworks.operators.ordered import OrderedGroups
from tillworks.operators.selection import filter_by_threshold
from tillworks.plans.sales.customers import customer_table, delivered_customers
from tillworks.plans.sales.report import build_sales_report
from tillworks.plans.sales.weights import weighted_count, with_weights
from tillworks.scratch import materialize
from tillworks.sources import deliveries, filesystem
from tillworks.sources.parameters import ReportParameters
from tillworks.sources.versioned import VersionedTable

SALE_SCHEMA = (
    "lote bigint, pos bigint, cliente_id bigint, producto string, monto double"
)
STORED_REPORT_SCHEMA = f"{SALE_SCHEMA}, id bigint, nombre string, edad bigint"
LEDGER_SCHEMA = (
    "lote bigint, n_sales bigint, filas_procesadas bigint, filas_filtradas bigint"
)


class IncrementalReport:
    """An append-only report loaded in whole batches (``lote`` values), with a ledger of row counts per batch."""

    def __init__(
        self, spark: SparkSession, store_dir: str, threshold: float = DEFAULT_THRESHOLD
    ):
        self.params = ReportParameters(threshold)
        self.report = VersionedTable(
            spark, filesystem.join(store_dir, "report"), STORED_REPORT_SCHEMA
        )
        self.entries = VersionedTable(
            spark, filesystem.join(store_dir, "ledger"), LEDGER_SCHEMA
        )

    def extend(
        self, sales: DataFrame, customers: DataFrame, n_increments: int = 1
    ) -> None:
        """Append the batches not yet in the ledger, in up to ``n_increments`` separately committed increments."""
        version = self.entries.last_version()
        if version > self.report.last_version():
            uncommitted = skewed_join(
                sales,
                self.entries.written_in(version).select("lote"),
                "lote",
                "left_semi",
            )
            self.report.append(
                build_sales_report(uncommitted, customers, self.params), version
            )
        for increment in self._increments(sales, n_increments):
            version += 1
            self.entries.append(self._count(increment, customers), version)
            self.report.append(
                build_sales_report(increment, customers, self.params), version
            )

    def ledger(self) -> DataFrame:
        """Return one row per committed batch, with the running total of reported rows."""
        committed = self.entries.read(as_of=self.report.last_version())
        cumulative = OrderedGroups(committed, [], "lote").scan(
            committed, sums={"earlier": col("filas_filtradas")}
        )
        return cumulative.withColumn(
            "filtradas_to_date", col("earlier") + col("filas_filtradas")
        ).drop("earlier")

    def _count(self, sales: DataFrame, customers: DataFrame) -> DataFrame:
        per_batch = with_weights(sales, customers).groupBy("lote")
        return per_batch.agg(
            count("*").alias("n_sales"),
            F.sum("weight").alias("filas_procesadas"),
            weighted_count(meets_threshold("monto", self.params.threshold)).alias(
                "filas_filtradas"
            ),
        )

    def _increments(self, sales: DataFrame, n: int) -> list[DataFrame]:
        """Split the sales not yet in the ledger into up to ``n`` batch ranges. Range filters allow data skipping."""
        processed = self.entries.read().select("lote")
        pending = sales.select("lote").distinct().join(processed, "lote", "left_anti")
        probs = [step / n for step in range(n)]
        first, last, quantiles = pending.agg(
            F.min("lote"), F.max("lote"), percentile_approx("lote", probs)
        ).first()
        if first is None:
            return []
        processed_in_range = processed.filter(col("lote").between(first, last))
        if not processed_in_range.isEmpty():
            sales = skewed_join(
                sales.filter(col("lote").between(first, last)),
                processed_in_range,
                "lote",
                "left_anti",
            )
        starts = sorted({first, *quantiles[1:]})
        ends = [start - 1 for start in starts[1:]] + [last]
        return [
            sales.filter(col("lote").between(start, end))
            for start, end in zip(starts, ends)
        ]


class RefreshedReport:
    """A report built on each customer's latest record. A refresh writes only the rows of changed customers."""

    def __init__(
        self,
        sales: DataFrame,
        customers: DataFrame,
        store_dir: str,
        threshold: float = DEFAULT_THRESHOLD,
    ):
        """Open the stored report, building it from the loaded ``customers`` on first use."""
        self.sales = filter_by_threshold(sales, "monto", threshold)
        self.customers = customer_table(customers, store_dir)
        schema = f"{SALE_SCHEMA}, nombre string, edad bigint"
        self.rows = VersionedTable(
            sales.sparkSession, filesystem.join(store_dir, "report"), schema
        )
        self._catch_up()

    def refresh(self, customer_files: DataFrame) -> DataFrame:
        """Apply delivered customer files, and return the report rows that were ``added`` or ``updated``."""
        existing = self.customers.read().select(
            "id", struct("nombre", "edad").alias("old")
        )
        joined = delivered_customers(deliveries.csv_records(customer_files)).join(
            existing, "id", "left"
        )
        changed = materialize(
            joined.filter(~struct("nombre", "edad").eqNullSafe(col("old")))
            .withColumn(
                "change_kind", when(col("old").isNull(), "added").otherwise("updated")
            )
            .drop("old")
        )
        self.customers.append(changed)
        self._catch_up()
        return self._rows_of(changed)

    def read(self) -> DataFrame:
        """Return the full report, using the rows written for each customer's latest version."""
        versions = self.customers.history(as_of=self.rows.last_version())
        latest_versions = versions.groupBy(col("id").alias("cliente_id")).agg(
            F.max("version").alias("version")
        )
        return skewed_join(
            self.rows.history(), latest_versions, ["cliente_id", "version"], "left_semi"
        ).drop("version")

    def _rows_of(self, customers: DataFrame) -> DataFrame:
        sales = self.sales.select("lote", "pos", *deliveries.SALE_FIELDS)
        return skewed_join(
            sales, customers.withColumnRenamed("id", "cliente_id"), "cliente_id"
        )

    def _catch_up(self) -> None:
        for version in range(
            self.rows.last_version() + 1, self.customers.last_version() + 1
        ):
            self.rows.append(self._rows_of(self.customers.written_in(version)), version)
