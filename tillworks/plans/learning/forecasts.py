"""Predict a run's failure risk and duration at launch time.

Jobs vary widely and most have few runs, so each prediction is the per-job mean shrunk towards the global
mean. The prior weight is chosen by leave-one-out cross-validation. Only launches before the cutoff are
used for training; ``runs`` is the output of ``launch_outcomes``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expm1, lit, log1p, when

from tillworks.functions.times import minus_days
from tillworks.operators.joins import skewed_join
from tillworks.plans.runs.outcomes import SUCCESS, is_failed_or_timed_out
from tillworks.scratch import materialize

PREDICTION_DAYS = 28
PRIOR_WEIGHTS = (0.03, 0.1, 0.3, 1.0, 2.0, 4.0, 8.0, 16.0, 64.0)
DEFAULT_PRIOR_WEIGHT = 2.0
MIN_RUNS_TO_VALIDATE = 50


def predict_failure_risk(
    launches: DataFrame, runs: DataFrame, days: int = PREDICTION_DAYS
) -> DataFrame:
    """Predict the failure or timeout probability of each launch in the last ``days`` days; 0.5 if there is no history."""
    label = when(is_failed_or_timed_out(), 1.0).when(col("outcome") == SUCCESS, 0.0)
    predictions = _predict(launches, runs, label, days)
    return predictions.select(
        "run_id", "job_id", coalesce("prediction", lit(0.5)).alias("risk")
    )


def predict_duration(
    launches: DataFrame, runs: DataFrame, days: int = PREDICTION_DAYS
) -> DataFrame:
    """Predict duration in seconds for each launch in the last ``days`` days, assuming success. Fitted on a log scale."""
    predictions = _predict(launches, runs, log1p("duration_s"), days)
    return predictions.select(
        "run_id", "job_id", expm1("prediction").alias("predicted_s")
    )


def _predict(
    launches: DataFrame, runs: DataFrame, target: Column, days: int
) -> DataFrame:
    """Return launches from the last ``days`` days with a ``prediction`` of the target; null if there is no history."""
    is_recent = col("launched_ts") >= minus_days(
        launches.agg(F.max("launched_ts")).scalar(), days
    )
    history = (
        runs.filter(~is_recent)
        .select("job_id", target.alias("y"))
        .filter(col("y").isNotNull())
    )
    moments = (
        count("*").alias("n"),
        F.sum("y").alias("total"),
        F.sum(col("y") ** 2).alias("squares"),
    )
    job_stats = materialize(history.groupBy("job_id").agg(*moments))
    global_mean, prior_weight = _fit_prior(job_stats)
    smoothed_mean = (col("total") + prior_weight * global_mean) / (
        col("n") + prior_weight
    )
    with_stats = skewed_join(
        launches.filter(is_recent), job_stats, "job_id", "left", sample_from=launches
    )
    return with_stats.withColumn("prediction", coalesce(smoothed_mean, global_mean))


def _fit_prior(job_stats: DataFrame) -> tuple[Column, float]:
    """Return the global mean and the prior weight that minimises the leave-one-out squared error.

    The error depends only on each job's count, sum and sum of squares, so all weights are evaluated in one pass.
    """
    n, total = col("n"), col("total")
    mean_value, n_validation_runs = job_stats.agg(
        F.sum(total) / F.sum(n), F.sum(when(n > 1, n))
    ).first()
    global_mean = lit(mean_value).cast("double")
    if (n_validation_runs or 0) < MIN_RUNS_TO_VALIDATE:
        return global_mean, DEFAULT_PRIOR_WEIGHT

    def squared_error(weight: float) -> Column:
        pooled_n = n + weight
        pooled_sum = total + weight * global_mean
        return F.sum(
            (
                pooled_n**2 * col("squares")
                - 2 * pooled_n * pooled_sum * total
                + n * pooled_sum**2
            )
            / (pooled_n - 1) ** 2
        )

    errors = job_stats.agg(*map(squared_error, PRIOR_WEIGHTS)).first()
    return global_mean, min(zip(errors, PRIOR_WEIGHTS))[1]
