"""Reliability metrics per job and per mapping file. ``runs`` is the output of ``launch_outcomes``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, struct, try_divide, when

from tillworks.operators.joins import skewed_join
from tillworks.operators.ordered import OrderedGroups
from tillworks.operators.sketches import approx_percentiles
from tillworks.plans.runs.outcomes import (
    FAILED,
    LAUNCH_ORDER,
    SUCCESS,
    TIMEOUT,
    is_failed_or_timed_out,
)
from tillworks.scratch import materialize


def job_reliability(runs: DataFrame) -> DataFrame:
    """Return each job's outcome counts, success rate among finished runs, and mean duration of successful runs."""
    n_success, n_failed, n_timeout = (
        count_if(col("outcome") == outcome) for outcome in (SUCCESS, FAILED, TIMEOUT)
    )
    n_finished = n_success + n_failed + n_timeout
    return runs.groupBy("job_id").agg(
        n_success.alias("n_success"),
        n_failed.alias("n_failed"),
        n_timeout.alias("n_timeout"),
        (count("*") - n_finished).alias("n_open"),
        try_divide(n_success, n_finished).alias("success_rate"),
        avg("duration_s").alias("mean_success_s"),
    )


def duration_quantiles(
    runs: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Estimate duration percentiles of each job's successful runs, to help tune its timeout."""
    estimates = approx_percentiles(
        runs.filter(col("outcome") == SUCCESS), "job_id", "duration_s", percentiles
    )
    return estimates.toDF("job_id", "pct", "n_runs", "approx_duration_s")


def failure_streaks(runs: DataFrame) -> DataFrame:
    """Return each job's streaks of failed or timed-out runs and when it recovered. Unfinished runs are ignored."""
    finished = runs.filter(is_failed_or_timed_out() | (col("outcome") == SUCCESS))
    finished = materialize(
        finished.select(
            "job_id", *LAUNCH_ORDER, is_failed_or_timed_out().alias("is_bad")
        )
    )
    spans = OrderedGroups(finished, "job_id", LAUNCH_ORDER).spans(finished, "is_bad")
    return spans.filter("is_bad").select(
        "job_id",
        col("first.run_id").alias("first_run_id"),
        col("first.launched_ts").alias("started_ts"),
        col("n_rows").alias("n_runs"),
        col("next.launched_ts").alias("recovered_ts"),
    )


def handover_verdicts(runs: DataFrame) -> DataFrame:
    """For each mapping file, return the run at which a fail-fast runner would stop, and the runner's exit code."""
    run_cols = [*LAUNCH_ORDER, "name", "outcome"]
    launches = materialize(
        runs.filter(col("mapping_file").isNotNull()).select("mapping_file", *run_cols)
    )
    failures = (
        launches.filter(is_failed_or_timed_out())
        .groupBy("mapping_file")
        .agg(F.min(struct(*run_cols)).alias("stop"))
    )
    no_failure = col("stop").isNull()
    before_failure = no_failure | (
        struct(*LAUNCH_ORDER) < struct("stop.launched_ts", "stop.run_id")
    )
    has_passed = before_failure & (col("outcome") == SUCCESS)
    totals = (
        skewed_join(launches, failures, "mapping_file", "left")
        .groupBy("mapping_file", "stop")
        .agg(count("*").alias("n_launches"), count_if(has_passed).alias("n_passed"))
    )
    return totals.select(
        "mapping_file",
        "n_launches",
        "n_passed",
        *[
            col("stop")[name].alias(f"stop_{name}")
            for name in ("run_id", "name", "outcome")
        ],
        when(~no_failure, 1)
        .when(col("n_passed") == col("n_launches"), 0)
        .cast("long")
        .alias("exit_code"),
    )
