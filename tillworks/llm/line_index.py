"""An LSM-tree index (O'Neil et al., 1996) of the line hashes seen so far, stored as levels of sorted runs.

A run is an immutable Parquet table (line_hash, n_docs, owner), bucketed and sorted by hash, that covers a range
of batches. Each batch adds a run to level 0, and a full level is compacted into one run at the next level. All
runs share the same bucketing, so joins shuffle and sort only the incoming batch, never the existing runs.

A run is active from when Spark writes its success marker until a compacted run covers its batches. A job that is
interrupted at any point can therefore be restarted with the same batches.
"""

import json
import re
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from tillworks.scratch import materialize
from tillworks.session import default_settings
from tillworks.sources import filesystem

MIN_DOCS = 3
RUNS_PER_LEVEL = 3
RUN_SCHEMA = "line_hash binary, n_docs bigint, owner bigint"
RUN_NAME = re.compile(r"level(\d+)-(\d+)-(\d+)-[0-9a-f]+")
SETTINGS_FILE = "settings.json"
# Without this, Spark ignores the sort order within buckets and re-sorts every run for each join.
SORTED_SCAN_CONF = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}


class SortedRun(NamedTuple):
    """A sorted run covering batches ``first`` through ``last``."""

    level: int
    first: int
    last: int
    path: str


class LineIndex:
    """A line index stored in ``folder``, created if it does not exist. Concurrent writers are not supported.

    A line counts as repeated once it appears in ``min_docs`` documents; the largest of their IDs is its ``owner``.
    ``n_buckets`` defaults to the session's shuffle partition count and is fixed when the index is created.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_docs: int = MIN_DOCS,
        n_buckets: int | None = None,
    ):
        # Qualify the path, since the catalog resolves relative paths against the warehouse directory.
        self.spark = spark
        self.folder = filesystem.qualify_path(spark, folder)
        self.min_docs = min_docs
        self._written: dict[str, filesystem.UniquePath] = {}
        settings_path = filesystem.join(folder, SETTINGS_FILE)
        if not self.runs():
            n_buckets = n_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            filesystem.write_text(
                spark,
                settings_path,
                json.dumps({"min_docs": min_docs, "n_buckets": n_buckets}),
            )
        settings = json.loads(filesystem.read_text(spark, settings_path))
        if settings["min_docs"] != min_docs:
            raise ValueError(
                f"The index in {folder} was made with min_docs={settings['min_docs']}"
            )
        self.n_buckets = settings["n_buckets"]

    def runs(self) -> list[SortedRun]:
        """Return the active runs, ordered from the oldest batches to the newest."""
        matches = filter(
            None,
            map(
                RUN_NAME.fullmatch,
                filesystem.iter_names_descending(self.spark, self.folder),
            ),
        )
        all_runs = [
            SortedRun(*map(int, match.groups()), filesystem.join(self.folder, match[0]))
            for match in matches
        ]
        active: list[SortedRun] = []
        for run in sorted(all_runs, key=lambda run: (run.first, -run.last)):
            if (
                not active or run.first > active[-1].last
            ) and filesystem.has_success_marker(self.spark, run.path):
                active.append(run)
        return active

    def add(self, batch_id: int, lines: DataFrame) -> None:
        """Index the (doc, line_hash) rows of new documents. Batch IDs must increase; replayed batches are skipped.

        A sort-merge anti join with each run drops lines that are already repeated in that run and whose owner
        would not change, so boilerplate does not keep growing the index.
        """
        runs = self.runs()
        if not runs or batch_id > runs[-1].last:
            n_docs = count_distinct("doc").alias("n_docs")
            owner = F.max("doc.doc_id").cast("long").alias("owner")
            # The extra aggregate stops Catalyst from pushing the joins below the repartition and shuffling the runs.
            new_entries = _merged(
                self._in_buckets(lines.groupBy("line_hash").agg(n_docs, owner))
            )
            for run in runs:
                known = (
                    self._in_order(run)
                    .toDF("known_hash", "n", "known_owner")
                    .filter(col("n") >= self.min_docs)
                )
                owner_unchanged = col("owner").isNull() | (
                    col("known_owner") >= col("owner")
                )
                is_known = (col("line_hash") == col("known_hash")) & owner_unchanged
                new_entries = new_entries.join(
                    known.hint("merge"), is_known, "left_anti"
                )
            with default_settings(self.spark, SORTED_SCAN_CONF):
                self._write(new_entries, 0, batch_id, batch_id)
        self._compact()

    def repeated(self, among: DataFrame | None = None) -> DataFrame:
        """Return (line_hash, owner) for repeated lines, restricted to the hashes in ``among`` if given."""
        runs = self.runs()
        with default_settings(self.spark, SORTED_SCAN_CONF):
            entries = (
                self._entries(runs)
                if among is None or not runs
                else materialize(self._probed(runs, among))
            )
        return _merged(entries).filter(col("n_docs") >= self.min_docs).drop("n_docs")

    def _probed(self, runs: list[SortedRun], lines: DataFrame) -> DataFrame:
        probe_keys = self._in_buckets(lines.select("line_hash").distinct()).hint(
            "merge"
        )
        return reduce(
            DataFrame.union,
            [
                self._in_order(run).join(probe_keys, "line_hash", "left_semi")
                for run in runs
            ],
        )

    def _compact(self) -> None:
        """Compact full levels. Superseded runs are deleted if this instance wrote them, and ignored otherwise."""
        while (
            len(latest_runs := self.runs()[-RUNS_PER_LEVEL:]) == RUNS_PER_LEVEL
            and latest_runs[0].level <= latest_runs[-1].level
        ):
            merged = self._in_buckets(_merged(self._entries(latest_runs)))
            self._write(
                merged,
                latest_runs[-1].level + 1,
                latest_runs[0].first,
                latest_runs[-1].last,
            )
            for run in latest_runs:
                if run.path in self._written:
                    self._written.pop(run.path).remove()

    def _in_buckets(self, df: DataFrame) -> DataFrame:
        return df.repartition(self.n_buckets, "line_hash")

    def _write(self, df: DataFrame, level: int, first: int, last: int) -> None:
        run = filesystem.UniquePath(
            self.spark, self.folder, f"level{level}-{first}-{last}"
        )
        writer = df.write.bucketBy(self.n_buckets, "line_hash").sortBy("line_hash")
        writer.saveAsTable(_table_name(run.path), format="parquet", path=run.path)
        self.spark.sql(f"DROP TABLE {_table_name(run.path)}")
        self._written[run.path] = run

    def _entries(self, runs: list[SortedRun]) -> DataFrame:
        """Read the runs in a single non-bucketed scan.

        Spark 4.1 treats a union of bucketed scans as bucketed, and then aggregates it incorrectly.
        """
        return self.spark.read.schema(RUN_SCHEMA).parquet(
            *[filesystem.escape_glob(run.path) for run in runs]
        )

    def _in_order(self, run: SortedRun) -> DataFrame:
        """Read a run as a bucketed, sorted table.

        Spark gets bucketing metadata only from the catalog, so an external table is created and immediately dropped.
        """
        name = _table_name(run.path)
        location = re.sub(r"(['\\])", r"\\\1", run.path)
        bucket_spec = f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {self.n_buckets} BUCKETS"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({RUN_SCHEMA}) USING parquet {bucket_spec} LOCATION '{location}'"
        )
        table = self.spark.table(name).select("*")
        self.spark.sql(f"DROP TABLE {name}")
        return table


def _table_name(run_path: str) -> str:
    return "line_run_" + run_path.rpartition("-")[2]


def _merged(entries: DataFrame) -> DataFrame:
    return entries.groupBy("line_hash").agg(
        F.sum("n_docs").alias("n_docs"), F.max("owner").alias("owner")
    )
