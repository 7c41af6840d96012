"""Derive one outcome per run from status polls.

Outcomes are determined by min aggregates over a run's polls, ordered by (ts, seq). These need no window, ignore
duplicates, support partial aggregation before the shuffle, and merge in any order, so streaming queries use them too.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    explode,
    lit,
    rtrim,
    struct,
    when,
)

from tillworks.functions.text import first_non_empty
from tillworks.functions.times import (
    timestamp_ntz_literal,
    plus_seconds,
    seconds_between,
)

SUCCESS = "SUCCESS"
FAILED = "FAILED"
TIMEOUT = "TIMEOUT"
ACTIVE = "ACTIVE"
UNPOLLED = "UNPOLLED"
NOT_LAUNCHED = "NOT_LAUNCHED"
LAUNCH_ORDER = ["launched_ts", "run_id"]

# Runner settings: the only terminal state, the default timeout, and the default log location.
TERMINATED = "TERMINATED"
DEFAULT_TIMEOUT_S = 7200
DEFAULT_LOG_BASE = "dbfs:/cluster-logs"

# Cluster log config fields that may specify the base log directory, in order of precedence.
LOG_BASE_FIELDS = (
    "dbfs.destination",
    "dbfs.path",
    "s3.destination",
    "s3.path",
    "volumes.destination",
    "volumes.path",
)

# Location of a cluster's two log files, relative to its own directory.
LOG_FOLDER = "driver"
LOG_STREAMS = ("stdout", "stderr")


def first_poll(condition: Column, *fields: Column | str) -> Column:
    """Return an aggregate that selects ts, seq and ``fields`` from the earliest poll matching ``condition``."""
    return F.min(when(condition, struct("ts", "seq", *fields)))


def has_cluster() -> Column:
    """Return whether a poll has a non-empty cluster id."""
    return col("cluster_instance.cluster_id") != ""


def is_failed_or_timed_out() -> Column:
    """Return whether a run failed or timed out."""
    return col("outcome").isin(FAILED, TIMEOUT)


def summary_columns() -> list[Column]:
    """Return the per-run aggregates that ``resolve_outcomes`` requires."""
    return [
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("last_ts"),
        first_poll(
            col("state.life_cycle_state") == TERMINATED, "state.result_state"
        ).alias("ending"),
        first_poll(has_cluster(), "cluster_instance.cluster_id").alias("placing"),
    ]


def resolve_outcomes(
    summaries: DataFrame, as_of: Column, timeout_s: float = DEFAULT_TIMEOUT_S
) -> DataFrame:
    """Add ``outcome``, ``end_ts``, ``result_state`` and ``cluster_id`` to run summaries, evaluated at ``as_of``."""
    deadline = plus_seconds("start_ts", timeout_s)
    ended_in_time = col("ending.ts") <= deadline
    outcome = (
        when(ended_in_time & (col("ending.result_state") == SUCCESS), SUCCESS)
        .when(ended_in_time, FAILED)
        .when(as_of > deadline, TIMEOUT)
        .otherwise(ACTIVE)
    )
    assigned_before_end = struct("placing.ts", "placing.seq") <= struct(
        "ending.ts", "ending.seq"
    )
    assigned_in_time = when(ended_in_time, assigned_before_end).otherwise(
        col("placing.ts") <= deadline
    )
    return summaries.withColumns(
        {
            "outcome": outcome,
            "end_ts": when(ended_in_time, col("ending.ts")).when(
                as_of > deadline, deadline
            ),
            "result_state": when(ended_in_time, col("ending.result_state")),
            "cluster_id": when(assigned_in_time, col("placing.cluster_id")),
        }
    )


def run_outcomes(
    polls: DataFrame,
    as_of: datetime | None = None,
    timeout_s: float = DEFAULT_TIMEOUT_S,
) -> DataFrame:
    """Return each run's outcome, start and end times, and the first cluster assigned before it ended or timed out.

    The first termination within ``timeout_s`` of a run's first poll determines the outcome: SUCCESS only for exactly
    that result, else FAILED. Without one, the run is TIMEOUT once ``as_of`` is past the deadline, else ACTIVE.
    ``as_of`` is a timezone-naive timestamp after which polls are ignored; it defaults to the latest poll time.
    """
    resolved = resolved_runs(polls, as_of, timeout_s)
    return resolved.select(
        "run_id", "outcome", "start_ts", "end_ts", "result_state", "cluster_id"
    )


def resolved_runs(
    polls: DataFrame,
    as_of: datetime | None = None,
    timeout_s: float = DEFAULT_TIMEOUT_S,
) -> DataFrame:
    """Return the same rows as ``run_outcomes``, with the ``summary_columns`` included."""
    if as_of is None:
        as_of_ts = polls.agg(F.max("ts")).scalar()
    else:
        as_of_ts = timestamp_ntz_literal(as_of)
        polls = polls.filter(col("ts") <= as_of_ts)
    return resolve_outcomes(
        polls.groupBy("run_id").agg(*summary_columns()), as_of_ts, timeout_s
    )


def failed_runs(polls: DataFrame, timeout_s: float = DEFAULT_TIMEOUT_S) -> DataFrame:
    """Return runs that terminated unsuccessfully by their deadline, with the page URL of the first terminal poll."""
    page_url = first_poll(col("state.life_cycle_state") == TERMINATED, "run_page_url")[
        "run_page_url"
    ]
    summaries = polls.groupBy("run_id").agg(
        *summary_columns(), page_url.alias("run_page_url")
    )
    failed = resolve_outcomes(summaries, col("last_ts"), timeout_s).filter(
        col("outcome") == FAILED
    )
    return failed.select(
        "run_id",
        "outcome",
        "start_ts",
        "end_ts",
        "result_state",
        "cluster_id",
        "run_page_url",
    )


def launch_outcomes(
    launches: DataFrame, polls: DataFrame, timeout_s: float = DEFAULT_TIMEOUT_S
) -> DataFrame:
    """Return every launch with its run's outcome (UNPOLLED if it has none), and ``duration_s`` if it succeeded."""
    joined = launches.join(run_outcomes(polls, timeout_s=timeout_s), "run_id", "left")
    duration = when(col("outcome") == SUCCESS, seconds_between("start_ts", "end_ts"))
    return joined.withColumns(
        {"outcome": coalesce("outcome", lit(UNPOLLED)), "duration_s": duration}
    )


def run_locations(polls: DataFrame, default_base: str = DEFAULT_LOG_BASE) -> DataFrame:
    """Return (run_id, logs_base, cluster_id) from each run's first poll that has a cluster id."""
    log_conf_cols = [
        f"cluster_spec.new_cluster.cluster_log_conf.{field}"
        for field in LOG_BASE_FIELDS
    ]
    log_base = coalesce(first_non_empty(*log_conf_cols), lit(default_base)).alias(
        "base"
    )
    polls_by_run = polls.filter(has_cluster()).groupBy("run_id")
    assignments = polls_by_run.agg(
        F.min(struct("ts", "seq", "cluster_instance.cluster_id", log_base)).alias(
            "placing"
        )
    )
    return assignments.select(
        "run_id",
        rtrim("placing.base", lit("/")).alias("logs_base"),
        "placing.cluster_id",
    )


def resolve_log_paths(
    polls: DataFrame, default_base: str = DEFAULT_LOG_BASE
) -> DataFrame:
    """Return the stdout and stderr log paths of each run."""
    streams = run_locations(polls, default_base).withColumn(
        "stream", explode(lit(list(LOG_STREAMS)))
    )
    path = concat_ws("/", "logs_base", "cluster_id", lit(LOG_FOLDER), "stream")
    return streams.select("run_id", "stream", "cluster_id", path.alias("log_path"))
