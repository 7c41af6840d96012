"""Write handover mappings in job launch order. Order matters because the runner stops at the first failed run."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillworks.operators.ordered import sort_with_row_number
from tillworks.plans.catalog.deploy import deployed_jobs, merge_specs
from tillworks.plans.catalog.listing import MAPPING, catalog_with_position
from tillworks.scratch import run_in_parallel, materialize
from tillworks.sources import filesystem
from tillworks.sources.documents import classify_documents
from tillworks.sources.sinks import json_sink


def write_handovers(pages: DataFrame, spec_files: DataFrame, out_dir: str) -> DataFrame:
    """Write the ``deploy`` and ``listing`` mappings, and return (source, name, place, listed_job_id).

    ``deploy`` contains every spec name, ordered by its first file, with the id that a deployment assigns to it.
    ``listing`` contains every catalog name, ordered by its first listed entry. ``place`` is 1-based.
    """

    def write_mapping(source: str, jobs: DataFrame, order_by: str) -> DataFrame:
        numbered = sort_with_row_number(jobs, order_by, "place")
        json_sink(numbered, filesystem.join(out_dir, source), MAPPING, "place")
        return numbered.select(
            lit(source).alias("source"), "name", "place", "listed_job_id"
        )

    def write_deploy_mapping() -> DataFrame:
        documents = materialize(classify_documents(spec_files))
        return write_mapping(
            "deploy",
            deployed_jobs(merge_specs(pages, documents), documents),
            "first_file",
        )

    def write_listing_mapping() -> DataFrame:
        return write_mapping(
            "listing",
            catalog_with_position(pages).withColumn("listed_job_id", col("job_id")),
            "first_listed",
        )

    deployed, listed = run_in_parallel(
        pages.sparkSession, write_deploy_mapping, write_listing_mapping
    )
    return deployed.union(listed)
