"""Streaming jobs that update the catalog as listing pages and specs arrive, in any order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by

from tillworks.operators.keyed import assign_ids, latest_by_key
from tillworks.plans.catalog.listing import (
    LISTING_ORDER,
    MAPPING,
    catalog,
    listed_ids,
    usable_entries,
)
from tillworks.plans.catalog.specs import unusable_specs, valid_specs
from tillworks.scratch import run_in_parallel, materialize
from tillworks.sources import filesystem
from tillworks.sources.documents import classify_documents
from tillworks.sources.sinks import json_sink
from tillworks.streaming.jobs import StreamJob, force_state_commit


class CatalogStream(StreamJob):
    """Maintains the last listed entry per name. A late, lower-numbered page never overwrites a higher one."""

    def __init__(self, spark: SparkSession, store_dir: str):
        super().__init__(spark, store_dir)
        self.catalog = self.table(
            "catalog", "name string, job_id bigint, page_no bigint", "name"
        )

    def transform(self, pages: DataFrame) -> DataFrame:
        """Keep the last entry per name, by listing order, in streaming state."""
        return latest_by_key(usable_entries(pages), "name", LISTING_ORDER)

    def on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the catalog entries for the names in the micro-batch."""
        if not self.catalog.upsert(batch_df, batch_id):
            force_state_commit(batch_df)

    def read(self) -> DataFrame:
        """Return (name, job_id, page_no) for every name listed so far."""
        return self.catalog.read()


class DeployStream(StreamJob):
    """Deploys spec files as they arrive. Each job name keeps its first id and uses the file whose name sorts last.

    Corrupt files and specs without a name go to the ``quarantine`` table. Each batch publishes its name-to-id mapping
    as one complete file in the ``mapping`` directory. The listing is aggregated once per query start, and batches
    only look up the result.
    """

    def __init__(self, pages: DataFrame, store_dir: str):
        super().__init__(pages.sparkSession, store_dir)
        self.pages = pages
        schema = "name string, listed_job_id bigint, job_id bigint, file_name string, n_files bigint, spec string"
        self.deployed = self.table("deployed", schema, "name")
        self.quarantine = self.table(
            "quarantine", "file_name string, status string, document string"
        )

    def transform(self, files: DataFrame) -> DataFrame:
        """Materialize a snapshot of the listing, then validate each file and extract its job name."""
        self.listed, self.listed_ids = run_in_parallel(
            self.spark,
            lambda: materialize(catalog(self.pages).toDF("name", "listed_job_id")),
            lambda: materialize(listed_ids(self.pages).distinct()),
        )
        return classify_documents(files)

    def on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Quarantine invalid specs, upsert valid ones and publish their id mapping."""
        documents = materialize(batch_df)
        run_in_parallel(
            self.spark,
            lambda: self.quarantine.append(unusable_specs(documents), batch_id),
            lambda: self.deployed.upsert(
                self._merged(valid_specs(documents), batch_id - 1), batch_id
            ),
        )
        self._publish_ids(batch_id)

    def _publish_ids(self, batch_id: int) -> None:
        mapping_dir = filesystem.join(self.store_dir, "mapping")
        file_name = f"{batch_id:010d}.json"
        if not filesystem.exists(self.spark, filesystem.join(mapping_dir, file_name)):
            staging = filesystem.UniquePath(self.spark, self.store_dir, "draft")
            json_sink(
                self.deployed.written_in(batch_id),
                filesystem.join(staging.path, file_name),
                MAPPING,
            )
            staging.publish(file_name, mapping_dir)
            staging.remove()

    def _merged(self, specs: DataFrame, as_of: int) -> DataFrame:
        """Merge ``specs`` with the deployed rows at version ``as_of`` and return the rows to upsert."""
        incoming = specs.withColumn("n_files", lit(1))
        candidates = self.deployed.lookup(specs, as_of).unionByName(
            incoming, allowMissingColumns=True
        )
        merged = candidates.groupBy("name").agg(
            F.max("job_id").alias("job_id"),
            F.max("file_name").alias("file_name"),
            max_by("spec", "file_name").alias("spec"),
            F.sum("n_files").alias("n_files"),
        )
        with_listed_ids = merged.join(
            self.listed.join(specs.select("name").distinct(), "name", "left_semi"),
            "name",
            "left",
        )
        jobs = materialize(
            with_listed_ids.withColumn("job_id", coalesce("job_id", "listed_job_id"))
        )
        used_ids = self.listed_ids.union(self.deployed.history(as_of).select("job_id"))
        is_new = col("job_id").isNull()
        return jobs.filter(~is_new).unionByName(
            assign_ids(jobs.filter(is_new), "name", "job_id", used_ids)
        )

    def read(self) -> DataFrame:
        """Return one row per deployed name, with its id, selected file and file count."""
        return self.deployed.read().drop("spec")
