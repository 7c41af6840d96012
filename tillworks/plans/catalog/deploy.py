"""Deploy a folder of specs: upsert them into the stored catalog by name, and export their ids."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, struct, when

from tillworks.operators.keyed import KEEP, upsert, upsert_by_name
from tillworks.plans.catalog.listing import MAPPING, catalog, listed_ids
from tillworks.plans.catalog.specs import unusable_specs, valid_specs
from tillworks.scratch import run_in_parallel, materialize
from tillworks.sources import filesystem
from tillworks.sources.documents import CORRUPT, classify_documents
from tillworks.sources.folders import read_folder
from tillworks.sources.sinks import json_sink, table_sink, text_sink
from tillworks.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

# One line of the change report: the action padded to six characters, the job's name and its id.
CHANGE_LINE_FORMAT = "%-6s %s -> %d"


def catalog_table(spark: SparkSession, store_dir: str) -> VersionedTable:
    """Return the table that stores every job's id and last deployed document."""
    schema = "name string, job_id bigint, file_name string, spec string"
    return VersionedTable(spark, filesystem.join(store_dir, "catalog"), schema, "name")


def merge_specs(
    pages: DataFrame, documents: DataFrame, stored: DataFrame | None = None
) -> DataFrame:
    """Return the catalog after a deployment, with each name's ``action`` and previous id, ``listed_job_id``.

    The listing is the source of truth for the id of every name it contains. ``stored`` adds the jobs and
    documents of earlier deployments.
    """
    existing = (
        catalog(pages)
        if stored is None
        else upsert(stored, catalog(pages), "name").drop("action")
    )
    target = existing.withColumn("listed_job_id", col("job_id"))
    return upsert_by_name(
        target, valid_specs(documents), "name", "job_id", "file_name", listed_ids(pages)
    )


def deployed_jobs(merged: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the jobs from ``merge_specs`` that have a spec.

    ``first_file`` determines a job's position in the handover mapping, although its last file is the one deployed.
    """
    first_files = (
        valid_specs(documents)
        .groupBy("name")
        .agg(F.min("file_name").alias("first_file"))
    )
    return merged.select(*MAPPING, "listed_job_id").join(first_files, "name")


def _changed_rows(merged: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the rows that are new or differ from the stored catalog."""
    previous = stored.select(struct(*stored.columns).alias("before"))
    is_unchanged = (col("name") == col("before.name")) & (
        struct(*stored.columns) == col("before")
    )
    return merged.join(previous, is_unchanged, "left_anti")


def change_report(upserted: DataFrame) -> DataFrame:
    """Return one ``line`` for each job that was created or reset."""
    changed = upserted.filter(col("action") != KEEP)
    return changed.select(
        format_string(CHANGE_LINE_FORMAT, "action", "name", "job_id").alias("line")
    )


def deploy(
    pages: DataFrame,
    spec_dir: str,
    mapping_path: str,
    store_dir: str,
    strict: bool = False,
) -> DataFrame:
    """Upsert the specs and return one row per job; ``file_name`` and ``spec`` show what this run deployed.

    The mapping contains only the deployed jobs, in file order, and is empty if the folder is missing.
    The ``catalog``, ``changes`` and ``skipped`` outputs are written to ``store_dir``. If ``strict``, a corrupt file
    fails the job before anything is deployed. Reruns are idempotent: no id or document changes.
    """
    spark = pages.sparkSession
    documents = materialize(
        classify_documents(read_folder(spark, spec_dir, missing_ok=True))
    )
    if strict and (
        corrupt := documents.filter(col("status") == CORRUPT)
        .select("file_name")
        .first()
    ):
        raise ValueError(f"Corrupt spec: {corrupt.file_name}")

    table = catalog_table(spark, store_dir)
    stored = table.read()
    merged = merge_specs(pages, documents, stored)
    is_deployed = col("action") != KEEP
    skipped_path = filesystem.join(store_dir, "skipped")
    n_skipped, _ = run_in_parallel(
        spark,
        lambda: table_sink(unusable_specs(documents), skipped_path).count(),
        lambda: table.upsert(_changed_rows(merged, stored)),
    )
    if n_skipped:
        log.warning(
            "Skipped %d corrupt or nameless spec files; see %s", n_skipped, skipped_path
        )
    run_in_parallel(
        spark,
        lambda: json_sink(
            deployed_jobs(merged, documents), mapping_path, MAPPING, "first_file"
        ),
        lambda: text_sink(change_report(merged), filesystem.join(store_dir, "changes")),
    )
    deployed_cols = [
        when(is_deployed, col(name)).alias(name) for name in ("file_name", "spec")
    ]
    return merged.select("name", "action", "listed_job_id", "job_id", *deployed_cols)
