"""Diagnose run failures and timeouts, and reconstruct each run's state history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    length,
    struct,
    substring,
    when,
)

from tillworks.functions import json_values
from tillworks.functions.columns import evaluate_once
from tillworks.functions.text import mask_digits
from tillworks.functions.times import seconds_between
from tillworks.operators.joins import skewed_join
from tillworks.operators.ordered import OrderedGroups
from tillworks.plans.runs.outcomes import (
    DEFAULT_TIMEOUT_S,
    FAILED,
    TERMINATED,
    TIMEOUT,
    first_poll,
    run_outcomes,
)

EXCERPT_CHARS = 2000


def excerpt(max_chars: int = EXCERPT_CHARS) -> Column:
    """Return the first ``max_chars`` code points of a run's output."""
    return substring("body", 1, max_chars).alias("excerpt")


def failure_excerpts(
    outcomes: DataFrame, outputs: DataFrame, max_chars: int = EXCERPT_CHARS
) -> DataFrame:
    """Return failed runs with the first ``max_chars`` code points of their output. Runs without output are kept."""
    excerpts = outputs.select(
        "run_id", excerpt(max_chars), (length("body") > max_chars).alias("truncated")
    )
    failed_runs = outcomes.filter(col("outcome") == FAILED)
    return failed_runs.join(
        excerpts.dropDuplicates(["run_id"]), "run_id", "left"
    ).fillna({"truncated": False})


def failure_reasons(
    failed_runs: DataFrame, outputs: DataFrame, launches: DataFrame
) -> DataFrame:
    """Group failed runs by the digit-masked error in their output. ``reason`` is null if there is no error."""
    json_values.allow_duplicate_keys(outputs.sparkSession)
    errors = outputs.select(
        "run_id",
        evaluate_once(json_values.parse_strict_field("body", "error")["value"]).alias(
            "error"
        ),
    )
    reasons = errors.select(
        "run_id", mask_digits(json_values.json_string("error")).alias("reason")
    )
    return (
        failed_runs.join(reasons.dropDuplicates(["run_id"]), "run_id", "left")
        .join(launches, "run_id", "left")
        .groupBy("reason")
        .agg(
            count("*").alias("n_runs"),
            count_distinct("job_id").alias("n_jobs"),
            F.max("end_ts").alias("last_ts"),
        )
    )


def timeout_causes(polls: DataFrame, timeout_s: float = DEFAULT_TIMEOUT_S) -> DataFrame:
    """Return each timed-out run's last known state, polling gap before the deadline, and any late termination."""
    timeouts = run_outcomes(polls, timeout_s=timeout_s).filter(
        col("outcome") == TIMEOUT
    )
    deadlines = timeouts.select("run_id", col("end_ts").alias("deadline"))
    state = col("state.life_cycle_state")
    within_deadline = col("ts") <= col("deadline")
    last_state_poll = F.max(
        when(
            within_deadline & state.isNotNull(),
            struct("ts", "seq", state.alias("stage")),
        )
    )
    late_termination = first_poll(state == TERMINATED, "state.result_state")
    return (
        skewed_join(polls.select("run_id", "ts", "seq", "state"), deadlines, "run_id")
        .groupBy("run_id")
        .agg(
            last_state_poll["stage"].alias("last_state"),
            seconds_between(
                F.max(when(within_deadline, col("ts"))), F.max("deadline")
            ).alias("silent_s"),
            late_termination["ts"].alias("late_end_ts"),
            late_termination["result_state"].alias("late_result"),
        )
    )


def state_spans(polls: DataFrame) -> DataFrame:
    """Return the intervals that each run spent in each lifecycle state. Each ends where the next begins."""
    states = polls.select("run_id", "ts", "seq", "state.life_cycle_state")
    spans = OrderedGroups(polls, "run_id", ["ts", "seq"]).spans(
        states, "life_cycle_state", drop_copies=True
    )
    return spans.select(
        "run_id",
        "span_no",
        "life_cycle_state",
        col("first.ts").alias("start_ts"),
        coalesce("next.ts", "last.ts").alias("end_ts"),
        col("n_rows").alias("n_polls"),
    )
