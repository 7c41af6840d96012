"""Slice cluster logs by run. Overlapping runs share lines, but runs are never joined to all of their lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, struct, when

from tillworks.functions.times import MICROS_PER_SECOND, epoch_micros, plus_seconds
from tillworks.operators.joins import skewed_join
from tillworks.operators.ranges import aggregate_in_ranges
from tillworks.plans.logs.chunks import LOG_KEY
from tillworks.plans.logs.lines import LAST_READ_DELAY_S, log_lines
from tillworks.plans.runs.outcomes import (
    DEFAULT_TIMEOUT_S,
    FAILED,
    LOG_STREAMS,
    SUCCESS,
    resolved_runs,
)
from tillworks.scratch import run_in_parallel, materialize


def run_slices(
    polls: DataFrame, chunks: DataFrame, timeout_s: int = DEFAULT_TIMEOUT_S
) -> DataFrame:
    """Return the line count, first line and last line per stream, for the window of each run that has a cluster.

    A run's window ends shortly after it terminates, or at its deadline if it does not terminate in time.
    """
    windows, reads = run_in_parallel(
        polls.sparkSession,
        lambda: materialize(_stream_windows(polls, timeout_s)),
        lambda: materialize(_lines_per_read(chunks)),
    )
    points = reads.withColumns(
        {"first_line_no": col("first.line_no"), "last_line_no": col("last.line_no")}
    )
    aggregations = {"n_lines": F.sum, "first_line_no": F.min, "last_line_no": F.max}
    slice_stats = aggregate_in_ranges(
        points, windows, "log", "slice", aggregations, timeout_s * MICROS_PER_SECOND
    )
    slices = slice_bounds = materialize(
        windows.join(slice_stats, "slice", "left").fillna({"n_lines": 0})
    )
    for bound in ("first", "last"):
        boundary_lines = reads.select("log", f"{bound}.*").toDF(
            "log", f"{bound}_line_no", f"{bound}_line"
        )
        slices = skewed_join(
            slices,
            boundary_lines,
            ["log", f"{bound}_line_no"],
            "left",
            sample_from=slice_bounds,
        )
    boundary_cols = "first_line_no", "first_line", "last_line_no", "last_line"
    return slices.select("slice.*", "log.cluster_id", "n_lines", *boundary_cols)


def _stream_windows(polls: DataFrame, timeout_s: int) -> DataFrame:
    runs = resolved_runs(polls, timeout_s=timeout_s).filter(
        col("cluster_id").isNotNull()
    )
    last_read_ts = when(
        col("outcome").isin(SUCCESS, FAILED), plus_seconds("end_ts", LAST_READ_DELAY_S)
    )
    return runs.withColumn("stream", explode(lit(list(LOG_STREAMS)))).select(
        struct("run_id", "stream").alias("slice"),
        struct(*LOG_KEY).alias("log"),
        epoch_micros("start_ts").alias("low"),
        epoch_micros(last_read_ts.otherwise(plus_seconds("start_ts", timeout_s))).alias(
            "high"
        ),
    )


def _lines_per_read(chunks: DataFrame) -> DataFrame:
    """Return the line count, first line and last line, grouped by log and the timestamp at which the lines began."""
    line = struct("line_no", "line")
    by_time = log_lines(chunks).groupBy(*LOG_KEY, "ts")
    reads = by_time.agg(
        count("*").alias("n_lines"),
        F.min(line).alias("first"),
        F.max(line).alias("last"),
    )
    return reads.select(
        struct(*LOG_KEY).alias("log"),
        epoch_micros("ts").alias("at"),
        "n_lines",
        "first",
        "last",
    )
