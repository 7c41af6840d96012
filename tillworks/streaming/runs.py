"""Streaming jobs over run status polls. Per-run state consists of a few min and max aggregates."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from tillworks.functions.times import timestamp_ntz_literal, plus_seconds
from tillworks.operators.keyed import latest_by_key, upsert_rows
from tillworks.plans.runs.diagnosis import excerpt
from tillworks.plans.runs.outcomes import (
    DEFAULT_TIMEOUT_S,
    FAILED,
    resolve_outcomes,
    first_poll,
    has_cluster,
    summary_columns,
)
from tillworks.streaming.jobs import (
    DEFAULT_ALLOWED_LATENESS,
    Release,
    BufferedStreamJob,
    StreamJob,
    force_state_commit,
)

SUMMARY_SCHEMA = """
    run_id bigint, start_ts timestamp_ntz, last_ts timestamp_ntz,
    ending struct<ts: timestamp_ntz, seq: bigint, result_state: string>,
    placing struct<ts: timestamp_ntz, seq: bigint, cluster_id: string>"""


class StatusBoard(StreamJob):
    """Maintains the latest status of each run. An out-of-order poll never overwrites a newer status."""

    def __init__(self, spark: SparkSession, store_dir: str):
        super().__init__(spark, store_dir)
        schema = """
            run_id bigint, start_ts timestamp_ntz, last_ts timestamp_ntz,
            life_cycle_state string, result_state string, cluster_id string"""
        self.board = self.table("board", schema, "run_id")

    def transform(self, polls: DataFrame) -> DataFrame:
        """Aggregate polls into each run's start time, latest status and first cluster ID."""
        latest_poll = F.max(
            struct("ts", "seq", "state.life_cycle_state", "state.result_state")
        )
        return polls.groupBy("run_id").agg(
            F.min("ts").alias("start_ts"),
            latest_poll["ts"].alias("last_ts"),
            latest_poll["life_cycle_state"].alias("life_cycle_state"),
            latest_poll["result_state"].alias("result_state"),
            first_poll(has_cluster(), "cluster_instance.cluster_id")[
                "cluster_id"
            ].alias("cluster_id"),
        )

    def on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the status of each run updated in this micro-batch."""
        if not self.board.upsert(batch_df, batch_id):
            force_state_commit(batch_df)

    def read(self) -> DataFrame:
        """Return the latest status, one row per run."""
        return self.board.read()


class OutcomeStream(BufferedStreamJob):
    """Emits each run's outcome once it terminates or times out. Polls from all runs advance the event-time clock."""

    time_column = "last_ts"
    summary_schema = SUMMARY_SCHEMA
    announced_schema = "run_id bigint, outcome string, start_ts timestamp_ntz, end_ts timestamp_ntz, cluster_id string"

    def __init__(
        self,
        spark: SparkSession,
        store_dir: str,
        settle: timedelta = DEFAULT_ALLOWED_LATENESS,
        timeout_s: float = DEFAULT_TIMEOUT_S,
    ):
        super().__init__(spark, store_dir, settle)
        self.timeout_s = timeout_s
        self.open_for = timedelta(seconds=timeout_s)
        self.arrivals = self.table("summaries", self.summary_schema)
        self.announced = self.table("announced", self.announced_schema, "run_id")

    def transform(self, polls: DataFrame) -> DataFrame:
        """Aggregate polls into the same per-run summary the batch job uses to resolve outcomes."""
        return polls.groupBy("run_id").agg(*summary_columns())

    def write_release(self, release: Release, previous: Release | None) -> None:
        """Upsert new or changed outcomes for runs that ended at or before the release horizon."""
        if self.announced.last_version() < release.version:
            self.announced.upsert(self._news(release, previous), release.version)

    def read_after(self, release: Release, previous: Release | None) -> DataFrame:
        """Return the emitted outcomes with the release's changes applied, without writing them."""
        return self.shown(
            upsert_rows(self.announced.read(), self._news(release, previous), "run_id")
        )

    def _news(self, release: Release, previous: Release | None) -> DataFrame:
        summaries = self.pending(release, previous)
        if previous:
            # A run not due in the previous release either times out after that horizon or has been updated since.
            was_open = col("last_ts") >= plus_seconds(
                timestamp_ntz_literal(previous.horizon), -self.timeout_s
            )
            summaries = summaries.filter(
                was_open | (col("version") > previous.last_batch)
            )
        runs = resolve_outcomes(
            latest_by_key(summaries, "run_id", "version"),
            timestamp_ntz_literal(release.clock),
            self.timeout_s,
        )
        ended_runs = self.describe(
            runs.filter(col("end_ts") <= timestamp_ntz_literal(release.horizon))
        )

        existing = self.announced.lookup(ended_runs)
        row_struct = struct(*existing.columns)
        joined = ended_runs.join(
            existing.select("run_id", row_struct.alias("earlier")), "run_id", "left"
        )
        should_emit = when(col("earlier").isNull(), self.is_wanted()).otherwise(
            row_struct != col("earlier")
        )
        return joined.filter(should_emit)

    def describe(self, runs: DataFrame) -> DataFrame:
        """Return the runs unchanged. Subclasses can override this to add output columns."""
        return runs

    def is_wanted(self) -> Column:
        """Return the predicate a run must satisfy to be emitted for the first time."""
        return lit(True)

    def shown(self, outcomes: DataFrame) -> DataFrame:
        """Return the reader-facing view of the emitted outcomes."""
        return outcomes

    def read(self) -> DataFrame:
        """Return the emitted outcomes, one row per run."""
        return self.shown(self.announced.read())


class FailureAlerts(OutcomeStream):
    """Emits one alert per failed run from the poll and output streams, regardless of arrival order.

    The streams are merged into one state row per run. A stream-stream outer join would need watermarks,
    which drop late data. An alert is retracted if a late poll shows that the run did not fail.
    """

    summary_schema = f"{SUMMARY_SCHEMA}, excerpt string"
    announced_schema = """
        run_id bigint, job_id bigint, end_ts timestamp_ntz, result_state string, excerpt string, outcome string"""

    def __init__(
        self,
        launches: DataFrame,
        store_dir: str,
        settle: timedelta = DEFAULT_ALLOWED_LATENESS,
        timeout_s: float = DEFAULT_TIMEOUT_S,
    ):
        super().__init__(launches.sparkSession, store_dir, settle, timeout_s)
        self.launches = launches

    def transform(self, polls: DataFrame, outputs: DataFrame) -> DataFrame:
        """Aggregate polls and outputs into a per-run summary that includes the output excerpt."""
        events = polls.unionByName(
            outputs.select("run_id", excerpt()), allowMissingColumns=True
        )
        return events.groupBy("run_id").agg(
            *summary_columns(), F.max("excerpt").alias("excerpt")
        )

    def describe(self, runs: DataFrame) -> DataFrame:
        """Enrich each run with the ``job_id`` from its launch record."""
        return runs.join(self.launches.select("run_id", "job_id"), "run_id", "left")

    def is_wanted(self) -> Column:
        """Return a predicate that restricts new alerts to failed runs."""
        return col("outcome") == FAILED

    def shown(self, outcomes: DataFrame) -> DataFrame:
        """Return the alerts that have not been retracted."""
        return outcomes.filter(self.is_wanted()).drop("outcome")
