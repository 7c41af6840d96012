"""Job run queries over a data directory. Queries that write files put them under ``out_dir``."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.plans.catalog.deploy import deploy
from tillworks.plans.catalog.listing import catalog
from tillworks.plans.catalog.specs import effective_specs
from tillworks.plans.runs import capacity, diagnosis, monitor, outcomes, reliability
from tillworks.scratch import resolve_output_dir
from tillworks.sources import filesystem
from tillworks.sources.documents import (
    parse_mappings,
    deduplicate_entries_with_position,
)
from tillworks.sources.folders import read_packed
from tillworks.sources.tables import read_table, read_tables, table_path


def _read_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_polls")


def _read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return outcomes.launch_outcomes(
        *read_tables(spark, data_dir, "run_launches", "run_polls")
    )


def _read_jobs_and_specs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    pages = read_table(spark, data_dir, "listing_pages")
    spec_files = read_packed(spark, data_dir, "spec_files")
    return catalog(pages), effective_specs(spec_files)


def run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's outcome, start and end times, and first cluster."""
    return outcomes.run_outcomes(_read_polls(spark, data_dir))


def run_log_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stdout and stderr log paths of each run."""
    return outcomes.resolve_log_paths(_read_polls(spark, data_dir))


def log_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct log path with the number of runs that wrote to it."""
    return (
        run_log_paths(spark, data_dir)
        .groupBy("log_path")
        .count()
        .withColumnRenamed("count", "n_runs")
    )


def monitor_runs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report the outcome of every job in the mapping files, with an output excerpt for failures."""
    tables = read_tables(spark, data_dir, "run_launches", "run_polls", "run_outputs")
    return monitor.monitor(
        *tables,
        resolve_output_dir(spark, out_dir),
        table_path(data_dir, "mapping_files")
    ).outcomes


def jobs_to_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the jobs in each started mapping file that still need to run, so that a retry can skip the others."""
    entries = deduplicate_entries_with_position(
        parse_mappings(read_packed(spark, data_dir, "mapping_files"))
    )
    return monitor.jobs_to_resume(entries, _read_runs(spark, data_dir))


def deploy_then_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    skip_deploy: bool = False,
) -> DataFrame:
    """Deploy the specs, write the mapping file, and use it to report each deployed job's latest run."""
    output_root = resolve_output_dir(spark, out_dir)
    mapping_path = filesystem.join(output_root, "mapping")
    pages, launches, polls = read_tables(
        spark, data_dir, "listing_pages", "run_launches", "run_polls"
    )
    if not skip_deploy:
        deploy(pages, table_path(data_dir, "spec_files"), mapping_path, output_root)
    return monitor.release_report(
        mapping_path, pages, launches, polls, filesystem.join(output_root, "release")
    )


def failure_excerpts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every failed run with its result state, page URL and an output excerpt."""
    failed_runs = outcomes.failed_runs(_read_polls(spark, data_dir))
    outputs = read_table(spark, data_dir, "run_outputs")
    excerpts = diagnosis.failure_excerpts(failed_runs, outputs)
    return excerpts.select(
        "run_id", "result_state", "run_page_url", "excerpt", "truncated"
    )


def failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the failed runs and affected jobs for each error."""
    failed_runs = outcomes.failed_runs(_read_polls(spark, data_dir))
    return diagnosis.failure_reasons(
        failed_runs, *read_tables(spark, data_dir, "run_outputs", "run_launches")
    )


def timeout_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state in which each timed-out run was stuck, and whether it terminated later."""
    return diagnosis.timeout_causes(_read_polls(spark, data_dir))


def run_state_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals that each run spent in each lifecycle state (queued, pending, running, etc.)."""
    return diagnosis.state_spans(_read_polls(spark, data_dir))


def job_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outcome counts, success rate and mean run duration for each job."""
    return reliability.job_reliability(_read_runs(spark, data_dir))


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's streaks of failed or timed-out runs, and when it recovered."""
    return reliability.failure_streaks(_read_runs(spark, data_dir))


def handover_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runner's overall result for each mapping file."""
    return reliability.handover_verdicts(_read_runs(spark, data_dir))


def approx_run_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each job's median and tail run durations."""
    return reliability.duration_quantiles(_read_runs(spark, data_dir))


def job_concurrency_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each deployed job's peak concurrency with the limit in its spec."""
    peaks = capacity.peak_concurrency(
        *read_tables(spark, data_dir, "run_launches", "run_polls")
    )
    return capacity.audit_concurrency_limits(
        *_read_jobs_and_specs(spark, data_dir), peaks
    )


def task_timeout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the task timeouts in each deployed job's spec against its run durations and the runner's timeout."""
    return capacity.audit_task_timeouts(
        *_read_jobs_and_specs(spark, data_dir), _read_runs(spark, data_dir)
    )


def cluster_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's busy time, idle time and peak concurrency."""
    return capacity.cluster_usage(outcomes.resolved_runs(_read_polls(spark, data_dir)))


def shared_cluster_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group jobs that share clusters and therefore must be migrated or maintained together."""
    return capacity.cluster_groups(
        *read_tables(spark, data_dir, "run_launches", "run_polls")
    )
