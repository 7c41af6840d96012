"""Track the jobs in mapping files from launch through status polls to an outcome."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, col, count, lit, max_by, struct, when

from tillworks.operators.joins import skewed_join
from tillworks.operators.keyed import latest_by_key
from tillworks.plans.catalog.listing import catalog
from tillworks.plans.catalog.mappings import load_mappings
from tillworks.plans.runs.diagnosis import excerpt
from tillworks.plans.runs.outcomes import (
    DEFAULT_LOG_BASE,
    DEFAULT_TIMEOUT_S,
    FAILED,
    LAUNCH_ORDER,
    NOT_LAUNCHED,
    is_failed_or_timed_out,
    launch_outcomes,
    resolve_log_paths,
)
from tillworks.scratch import run_in_parallel, materialize
from tillworks.sources import filesystem
from tillworks.sources.documents import deduplicate_entries, parse_mappings
from tillworks.sources.folders import read_folder
from tillworks.sources.sinks import table_sink
from tillworks.sources.tables import create_literal_df

# The name under which the runner records a job that was started by its id.
STARTED_BY_ID = "JOB"
MAPPING_ENTRY_KEY = ["mapping_file", "name"]


@dataclass(frozen=True)
class MonitoringResult:
    """The stored outcome table and the number of runs in it that failed or timed out."""

    outcomes: DataFrame
    n_bad: int

    @property
    def exit_code(self) -> int:
        """Return 1 if any run failed or timed out, otherwise 0."""
        return int(self.n_bad > 0)


def monitor(
    launches: DataFrame,
    polls: DataFrame,
    outputs: DataFrame,
    out_dir: str,
    mapping_dir: str | None = None,
    job_id: int | None = None,
    timeout_s: float = DEFAULT_TIMEOUT_S,
    log_base: str = DEFAULT_LOG_BASE,
) -> MonitoringResult:
    """Resolve an outcome for every launch and unlaunched mapping entry, or for the launches of a single job.

    Writes the tables ``outcomes``, ``log_paths`` and ``unreadable`` (mapping files), and the overall result to
    ``verdict.txt``. Reports all failures and timeouts, not just the first. A missing mapping is an error.
    """
    spark = launches.sparkSession
    if job_id is not None:
        launches = launches.filter(col("job_id") == job_id)
        requested = create_literal_df(
            spark, [(STARTED_BY_ID, job_id)], "name string, job_id bigint"
        )
        join_keys = ["job_id"]
    elif mapping_dir is not None:
        entries = load_mappings(
            read_folder(spark, mapping_dir), filesystem.join(out_dir, "unreadable")
        )
        requested = entries.withColumnRenamed("file_name", "mapping_file")
        join_keys = MAPPING_ENTRY_KEY
    else:
        raise ValueError("Name either the mapping folder or one job id")

    unlaunched = requested.join(
        launches.select(*join_keys).distinct(), join_keys, "left_anti"
    )
    launched = _with_excerpts(launch_outcomes(launches, polls, timeout_s), outputs)
    outcomes = launched.unionByName(
        unlaunched.withColumn("outcome", lit(NOT_LAUNCHED)), allowMissingColumns=True
    )
    log_paths = resolve_log_paths(polls, log_base).join(launches, "run_id", "left_semi")
    stored_outcomes, _ = run_in_parallel(
        spark,
        lambda: table_sink(outcomes, filesystem.join(out_dir, "outcomes")),
        lambda: table_sink(log_paths, filesystem.join(out_dir, "log_paths")),
    )
    n_unsuccessful = stored_outcomes.filter(is_failed_or_timed_out()).count()
    status_message = (
        f"FAILED: {n_unsuccessful} runs failed or timed out\n"
        if n_unsuccessful
        else "OK\n"
    )
    filesystem.write_text(
        spark, filesystem.join(out_dir, "verdict.txt"), status_message
    )
    return MonitoringResult(stored_outcomes, n_unsuccessful)


def _with_excerpts(runs: DataFrame, outputs: DataFrame) -> DataFrame:
    joined = runs.join(
        outputs.select("run_id", excerpt()).dropDuplicates(["run_id"]), "run_id", "left"
    )
    failure_excerpt = when(col("outcome") == FAILED, col("excerpt")).alias("excerpt")
    return joined.select(
        *MAPPING_ENTRY_KEY, "run_id", "job_id", "outcome", "cluster_id", failure_excerpt
    )


def jobs_to_resume(entries: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the entries of each started mapping file that have no successful or in-progress run.

    The runner stops at the first failure or timeout, and restarting the file would rerun all earlier jobs. Jobs
    run in ``place`` order, so the lowest remaining position is next. ``entries`` is the result of
    ``deduplicate_entries_with_position``, and ``runs`` is the result of ``launch_outcomes``.
    """
    attempts = runs.groupBy(*MAPPING_ENTRY_KEY).agg(
        count("*").alias("n_attempts"),
        bool_and(is_failed_or_timed_out()).alias("all_bad"),
        max_by("outcome", struct(*LAUNCH_ORDER)).alias("last_outcome"),
    )
    mapped_jobs = entries.withColumnRenamed("file_name", "mapping_file").filter(
        col("job_id").isNotNull()
    )
    started_file_jobs = skewed_join(
        mapped_jobs, runs.select("mapping_file").distinct(), "mapping_file", "left_semi"
    )
    unlaunched_defaults = {
        "n_attempts": 0,
        "all_bad": True,
        "last_outcome": NOT_LAUNCHED,
    }
    remaining = (
        started_file_jobs.join(attempts, MAPPING_ENTRY_KEY, "left")
        .fillna(unlaunched_defaults)
        .filter("all_bad")
    )
    return remaining.select(
        *MAPPING_ENTRY_KEY, "job_id", "n_attempts", "last_outcome", "place"
    )


def release_report(
    mapping_path: str,
    pages: DataFrame,
    launches: DataFrame,
    polls: DataFrame,
    report_path: str,
) -> DataFrame:
    """Write a report of the latest run of every job in the mapping produced by the deployment.

    This is the second stage of a release. It shares only the mapping with the deployment stage, so it can be
    restarted independently. It fails if the mapping is missing, incomplete or unreadable.
    """
    mappings = _read_handover(pages.sparkSession, mapping_path)
    latest_launches = latest_by_key(
        launches.select("job_id", *LAUNCH_ORDER), "job_id", LAUNCH_ORDER
    )
    latest_runs = launch_outcomes(latest_launches, polls).select(
        "job_id", "run_id", "outcome"
    )
    report = (
        skewed_join(
            deduplicate_entries(mappings),
            latest_runs,
            "job_id",
            "left",
            sample_from=mappings,
        )
        .join(
            catalog(pages).withColumnRenamed("job_id", "listed_job_id"), "name", "left"
        )
        .fillna({"outcome": NOT_LAUNCHED})
    )
    return table_sink(
        report.select("name", "listed_job_id", "run_id", "outcome"), report_path
    )


def _read_handover(spark: SparkSession, path: str) -> DataFrame:
    if not (
        filesystem.is_file(spark, path) or filesystem.has_success_marker(spark, path)
    ):
        raise FileNotFoundError(f"No finished mapping at {path}; deploy first")
    mappings = materialize(parse_mappings(read_folder(spark, path)))
    if unreadable := mappings.filter(~col("readable")).first():
        raise ValueError(f"Unreadable mapping: {unreadable.file_name}")
    return mappings
