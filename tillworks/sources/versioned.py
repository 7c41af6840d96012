"""A versioned Parquet table with crash-safe append, upsert and overwrite."""

import re
import uuid
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tillworks.functions.columns import ColumnNames, as_list
from tillworks.operators.keyed import latest_by_key
from tillworks.sources import filesystem
from tillworks.sources.tables import create_literal_df

COMPACT_AFTER = 32
_VERSION_FOLDER_PATTERN = re.compile(r"(?P<version>\d+)-(?P<kind>full|part)-\w+")


class _TableVersion(NamedTuple):
    version: int
    is_full: bool
    path: str


class VersionedTable:
    """A table that stores each write in a new versioned subdirectory, committed by Spark's ``_SUCCESS`` marker.

    Nothing is renamed or deleted, so readers never see a partial write and older versions stay readable.
    Writing an existing version is a no-op, which makes replays idempotent. If ``key`` is set, later rows
    supersede earlier rows with the same key. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: ColumnNames = ()
    ):
        self.spark = spark
        self.path = str(path)
        self.schema = schema
        self.key = as_list(key)

    def last_version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return next((commit.version for commit in self._finished()), -1)

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot at version ``as_of``."""
        commits = self._live(as_of)
        df = self._load(commits)
        if self.key and len(commits) > 1:
            df = latest_by_key(df, self.key, "version")
        return df.drop("version")

    def lookup(self, keys_df: DataFrame, as_of: int | None = None) -> DataFrame:
        """Return the latest row for each key in ``keys_df``. Other keys are filtered out before deduplication."""
        df = self.history(as_of).join(
            keys_df.select(*self.key).distinct(), self.key, "left_semi"
        )
        return latest_by_key(df, self.key, "version").drop("version")

    def history(self, as_of: int | None = None, since: int = 0) -> DataFrame:
        """Return all rows with their ``version``, starting at the last overwrite or ``since``, whichever is later."""
        return self._load(self._live(as_of, since))

    def written_in(self, version: int) -> DataFrame:
        """Return the rows written in a single version."""
        return self.history(as_of=version, since=version).drop("version")

    def append(self, df: DataFrame, version: int | None = None) -> bool:
        """Append rows as ``version`` (default: the next one). Return False if that version already exists."""
        return self._write(df, version, "part")

    def replace(self, df: DataFrame, version: int | None = None) -> bool:
        """Like ``append``, but write a full snapshot that supersedes all earlier versions."""
        return self._write(df, version, "full")

    def upsert(self, df: DataFrame, version: int | None = None) -> bool:
        """Upsert one row per changed key, periodically compacting the table to limit read amplification."""
        if len(self._live()) < COMPACT_AFTER:
            return self.append(df, version)
        updates = self._conformed(df).withColumn(
            "version", lit(self.last_version() + 1)
        )
        return self.replace(
            latest_by_key(updates.unionByName(self.history()), self.key, "version"),
            version,
        )

    def _conformed(self, df: DataFrame) -> DataFrame:
        return df.select(
            *[
                col(field.name).cast(field.dataType)
                for field in StructType.fromDDL(self.schema)
            ]
        )

    def _write(self, df: DataFrame, version: int | None, kind: str) -> bool:
        if version is None:
            version = self.last_version() + 1
        elif self._live(as_of=version, since=version):
            return False
        path = filesystem.join(self.path, f"{version:010d}-{kind}-{uuid.uuid4().hex}")
        writer = (
            self._conformed(df).withColumn("version", lit(version).cast("long")).write
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            path
        )
        return True

    def _finished(
        self, as_of: int | None = None, since: int = 0
    ) -> Iterator[_TableVersion]:
        """Yield the commits in the version range, newest first, so callers can stop before checking older ones."""
        for match in filter(
            None,
            map(
                _VERSION_FOLDER_PATTERN.fullmatch,
                filesystem.iter_names_descending(self.spark, self.path),
            ),
        ):
            candidate = _TableVersion(
                int(match["version"]),
                match["kind"] == "full",
                filesystem.join(self.path, match[0]),
            )
            if candidate.version < since:
                return
            if (
                as_of is None or candidate.version <= as_of
            ) and filesystem.has_success_marker(self.spark, candidate.path):
                yield candidate

    def _live(self, as_of: int | None = None, since: int = 0) -> list[_TableVersion]:
        """Return the commits in the version range that are not superseded by a full snapshot in that range."""
        commits = []
        for commit in self._finished(as_of, since):
            commits.append(commit)
            if commit.is_full:
                break
        return commits

    def _load(self, commits: list[_TableVersion]) -> DataFrame:
        schema = f"{self.schema}, version bigint"
        if not commits:
            return create_literal_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *[filesystem.escape_glob(commit.path) for commit in commits]
        )
