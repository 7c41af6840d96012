"""Load and audit the name-to-id mapping files that earlier deployments wrote for the runner."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from tillworks.operators.joins import skewed_join
from tillworks.operators.ordered import OrderedGroups
from tillworks.scratch import materialize
from tillworks.sources.documents import deduplicate_entries, parse_mappings
from tillworks.sources.sinks import table_sink


def load_mappings(files: DataFrame, unreadable_path: str) -> DataFrame:
    """Return the deduplicated entries of all mapping files.

    Files that aren't a single JSON object are listed in a table at ``unreadable_path``.
    """
    parsed = materialize(parse_mappings(files))
    table_sink(parsed.filter(~col("readable")).select("file_name"), unreadable_path)
    return deduplicate_entries(parsed)


def audit_mappings(entries: DataFrame, jobs: DataFrame) -> DataFrame:
    """Check each entry against the catalog and set its ``status``: no_id, current, replaced, renamed or gone."""
    entries = materialize(entries)
    with_catalog_id = skewed_join(
        entries, jobs.withColumnRenamed("job_id", "catalog_job_id"), "name", "left"
    )
    catalog_ids = jobs.select("job_id", lit(True).alias("id_is_listed")).distinct()
    status = (
        when(col("job_id").isNull(), "no_id")
        .when(col("job_id") == col("catalog_job_id"), "current")
        .when(col("catalog_job_id").isNotNull(), "replaced")
        .when(col("id_is_listed"), "renamed")
        .otherwise("gone")
    )
    joined = skewed_join(
        with_catalog_id, catalog_ids, "job_id", "left", sample_from=entries
    )
    return joined.select(
        "file_name", "name", "job_id", "catalog_job_id", status.alias("status")
    )


def history(entries: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per span of files in which a name kept the same id.

    Reverting to an earlier id starts a new version.
    """
    valid_entries = materialize(entries.filter(col("job_id").isNotNull()))
    versions = OrderedGroups(valid_entries, "name", "file_name").spans(
        valid_entries, "job_id"
    )
    return versions.select(
        "name",
        col("span_no").alias("version_no"),
        "job_id",
        col("first.file_name").alias("first_file"),
        col("last.file_name").alias("last_file"),
        col("n_rows").alias("n_files"),
        col("next").isNull().alias("is_current"),
    )
