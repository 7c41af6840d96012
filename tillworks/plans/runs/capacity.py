"""Measure job concurrency and cluster utilization, and audit the limits in job specs against actual usage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from tillworks.functions.amounts import sum_if
from tillworks.functions.json_values import json_integer
from tillworks.functions.times import seconds_between
from tillworks.operators.graph import connected_components
from tillworks.operators.joins import skewed_join
from tillworks.operators.ranges import overlap_timeline
from tillworks.plans.catalog.specs import spec_field, extract_tasks
from tillworks.plans.runs.outcomes import DEFAULT_TIMEOUT_S, has_cluster
from tillworks.scratch import materialize

NEAR_LIMIT_RATIO = 0.8


def peak_concurrency(launches: DataFrame, polls: DataFrame) -> DataFrame:
    """Return each job's peak number of concurrent runs. A run is active from its launch until its last poll."""
    run_intervals = launches.join(
        polls.groupBy("run_id").agg(F.max("ts").alias("last_ts")), "run_id"
    )
    timeline = overlap_timeline(
        run_intervals, "job_id", "launched_ts", "last_ts", sample_from=launches
    )
    return timeline.groupBy("job_id").agg(
        F.sum("n_started").alias("n_runs"), F.max("n_open").alias("peak_runs")
    )


def audit_concurrency_limits(
    jobs: DataFrame, specs: DataFrame, peaks: DataFrame
) -> DataFrame:
    """Compare each deployed job's peak concurrency with the ``max_concurrent_runs`` in its spec."""
    limits = specs.select(
        "name",
        json_integer(spec_field("$.max_concurrent_runs")).alias("max_concurrent_runs"),
    )
    deployed = materialize(jobs.join(limits, "name"))
    exceeded = coalesce(col("peak_runs") > col("max_concurrent_runs"), lit(False))
    return skewed_join(deployed, peaks, "job_id").select(
        "name",
        "job_id",
        "n_runs",
        "peak_runs",
        "max_concurrent_runs",
        exceeded.alias("exceeded"),
    )


def audit_task_timeouts(
    jobs: DataFrame,
    specs: DataFrame,
    runs: DataFrame,
    runner_timeout_s: float = DEFAULT_TIMEOUT_S,
) -> DataFrame:
    """Compare the sum of each deployed job's task timeouts with its longest successful run.

    The ``verdict`` is no_limit if a task has no positive timeout, outlasts_runner if the sum exceeds the runner's
    timeout, tight if a run used at least ``NEAR_LIMIT_RATIO`` of the sum, untested if no run succeeded, else ok.
    ``runs`` is the result of ``launch_outcomes``.
    """
    timeout = col("timeout_seconds").cast("double")
    total_timeout = when(count_if(timeout > 0) == count("*"), F.sum(timeout))
    job_timeouts = (
        extract_tasks(specs).groupBy("name").agg(total_timeout.alias("allowed_s"))
    )
    max_durations = runs.groupBy("job_id").agg(F.max("duration_s").alias("longest_s"))
    audit_status = (
        when(col("allowed_s").isNull(), "no_limit")
        .when(col("allowed_s") > runner_timeout_s, "outlasts_runner")
        .when(col("longest_s") >= NEAR_LIMIT_RATIO * col("allowed_s"), "tight")
        .when(col("longest_s").isNull(), "untested")
        .otherwise("ok")
    )
    joined = skewed_join(
        materialize(jobs.join(job_timeouts, "name")), max_durations, "job_id", "left"
    )
    return joined.select(
        "name", "job_id", "allowed_s", "longest_s", audit_status.alias("verdict")
    )


def cluster_usage(runs: DataFrame) -> DataFrame:
    """Return each cluster's run count, peak concurrency, and busy and idle seconds from its first run to its last.

    ``runs`` is the result of ``resolved_runs``. An active run counts until its last poll. Overlapping time is
    counted once. A zero-duration run is counted, but does not overlap other runs or end an idle period.
    """
    end_ts = coalesce("end_ts", "last_ts").alias("end_ts")
    run_intervals = materialize(
        runs.filter(col("cluster_id").isNotNull()).select(
            "cluster_id", "start_ts", end_ts
        )
    )
    timeline = overlap_timeline(run_intervals, "cluster_id", "start_ts", "end_ts")
    timeline_and_runs = timeline.unionByName(run_intervals, allowMissingColumns=True)
    is_busy = col("n_open") > 0
    duration_s = seconds_between("since", "until")
    return timeline_and_runs.groupBy("cluster_id").agg(
        count("start_ts").alias("n_runs"),
        coalesce(F.max("n_open"), lit(1)).alias("peak_runs"),
        sum_if(is_busy, duration_s).alias("busy_s"),
        sum_if(~is_busy, duration_s).alias("idle_s"),
    )


def cluster_groups(launches: DataFrame, polls: DataFrame) -> DataFrame:
    """Group jobs into connected components by shared clusters. A job without a cluster forms its own group."""
    run_clusters = (
        polls.filter(has_cluster())
        .select("run_id", "cluster_instance.cluster_id")
        .distinct()
    )
    job_clusters = skewed_join(
        run_clusters, launches.select("run_id", "job_id"), "run_id", sample_from=polls
    )
    edges = job_clusters.unionByName(
        launches.select("job_id"), allowMissingColumns=True
    )
    return connected_components(edges, "job_id", "cluster_id").toDF(
        "job_id", "group_id", "n_jobs", "n_clusters"
    )
