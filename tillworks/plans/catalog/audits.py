"""Audits for drift from deploying by name: shadowed jobs, mistyped names, unused jobs and unlinked paths."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, lower, max_by, struct, when

from tillworks.functions.times import minus_days
from tillworks.operators.joins import skewed_join
from tillworks.operators.similarity import join_within_one_edit
from tillworks.plans.catalog.listing import (
    LISTING_ORDER,
    deduplicate_pages,
    usable_entries,
)
from tillworks.plans.catalog.specs import paths
from tillworks.scratch import materialize

UNUSED_AFTER_DAYS = 30


def shadowed_jobs(pages: DataFrame) -> DataFrame:
    """Return the job ids that are shadowed in the catalog by a later entry with the same name."""
    grouped = usable_entries(deduplicate_pages(pages)).groupBy("name", "job_id")
    pairs = materialize(
        grouped.agg(
            count("*").alias("n_listed"), F.max(struct(*LISTING_ORDER)).alias("last")
        )
    )
    latest = pairs.groupBy("name").agg(max_by("job_id", "last").alias("winner_job_id"))
    shadowed = skewed_join(pairs, latest, "name").filter(
        col("job_id") != col("winner_job_id")
    )
    latest_ids = latest.select(
        col("winner_job_id").alias("job_id"), lit(True).alias("wins")
    ).distinct()
    return skewed_join(
        shadowed, latest_ids, "job_id", "left", sample_from=pairs
    ).select(
        "name",
        "job_id",
        "winner_job_id",
        "n_listed",
        col("last.page_no").alias("last_page_no"),
        col("wins").isNotNull().alias("wins_elsewhere"),
    )


def mistyped_names(spec_names: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return spec names that would create a new job but are within one edit of a listed name, ignoring case."""
    jobs = materialize(
        jobs.select(
            col("name").alias("catalog_name"), "job_id", lower("name").alias("listed")
        )
    )
    unmatched = spec_names.join(jobs, col("name") == col("catalog_name"), "left_anti")
    unmatched = materialize(
        unmatched.select(col("name").alias("spec_name"), lower("name").alias("wanted"))
    )
    return join_within_one_edit(unmatched, jobs, "wanted", "listed").select(
        "spec_name", "catalog_name", "job_id", "distance"
    )


def unused_jobs(
    jobs: DataFrame,
    spec_names: DataFrame,
    launches: DataFrame,
    days: int = UNUSED_AFTER_DAYS,
) -> DataFrame:
    """Return catalog jobs not launched within ``days`` of the latest launch, flagging those that still have a spec."""
    last_launches = launches.groupBy("job_id").agg(
        F.max("launched_ts").alias("last_launched_ts")
    )
    cutoff = minus_days(launches.agg(F.max("launched_ts")).scalar(), days)
    last_launched = col("last_launched_ts")
    with_last_launch = skewed_join(materialize(jobs), last_launches, "job_id", "left")
    unused = with_last_launch.filter(last_launched.isNull() | (last_launched < cutoff))
    flagged = unused.join(spec_names.withColumn("has_spec", lit(True)), "name", "left")
    return flagged.withColumn("has_spec", col("has_spec").isNotNull())


def path_usage(specs: DataFrame) -> DataFrame:
    """Count the specs that write and read each path, and set its ``status``: external, contested, unread or linked."""
    n_writers = count_if("writes")
    n_readers = count_if(~col("writes"))
    status = (
        when(n_writers == 0, "external")
        .when(n_writers > 1, "contested")
        .when(n_readers == 0, "unread")
    )
    by_path = paths(specs).distinct().groupBy("path")
    return by_path.agg(
        n_writers.alias("n_writers"),
        n_readers.alias("n_readers"),
        status.otherwise("linked").alias("status"),
    )


def output_conflicts(specs: DataFrame) -> DataFrame:
    """Return one row per spec and output path that another spec also writes, with the path's writer count."""
    outputs = materialize(
        paths(specs)
        .filter("writes")
        .select(col("path").alias("output_path"), "name")
        .distinct()
    )
    conflicts = (
        outputs.groupBy("output_path")
        .agg(count("*").alias("n_writers"))
        .filter(col("n_writers") > 1)
    )
    return skewed_join(outputs, conflicts, "output_path")
