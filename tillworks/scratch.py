"""Store intermediate results on shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillworks.session import clone_session
from tillworks.sources import filesystem
from tillworks.sources.filesystem import UniquePath, TemporaryFolder

MAX_PARALLEL_ACTIONS = 8
SINGLE_MACHINE_MASTERS = ("local", "local-cluster")
MAX_OPEN_BUCKETS = 64

_application_folders: dict[str, TemporaryFolder] = {}
_current_scope: ContextVar[TemporaryFolder | None] = ContextVar(
    "scratch_scope", default=None
)
_materialized_paths: WeakKeyDictionary[DataFrame, UniquePath] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a session on one machine may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] not in SINGLE_MACHINE_MASTERS:
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillworks-"))
    return sc.getCheckpointDir()


def get_application_folder(spark: SparkSession) -> TemporaryFolder:
    """Return this application's scratch folder on shared storage. It is removed when the application ends."""
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        _application_folders[app_id] = TemporaryFolder(spark, shared_folder(spark))
    return _application_folders[app_id]


def _new_unique_path(spark: SparkSession, label: str) -> UniquePath:
    return UniquePath(
        spark, (_current_scope.get() or get_application_folder(spark)).path, label
    )


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique temporary path tied to the enclosing ``scratch_scope``, or to the application if there is none."""
    return _new_unique_path(spark, label).path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Use a dedicated scratch folder and remove it on exit, so long-running jobs don't accumulate temporary files."""
    folder = TemporaryFolder(spark, shared_folder(spark))
    token = _current_scope.set(folder)
    try:
        yield
    finally:
        _current_scope.reset(token)
        folder.remove()


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir``, or a new scratch path if it is None."""
    return new_scratch_path(spark, "output") if out_dir is None else str(out_dir)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back.

    This truncates the lineage and gives downstream steps accurate size statistics, column pruning and filter pushdown.
    """
    folder = _new_unique_path(df.sparkSession, "step")
    df.write.parquet(folder.path)
    table = df.sparkSession.read.schema(df.schema).parquet(
        filesystem.escape_glob(folder.path)
    )
    _materialized_paths[table] = folder
    return table


def materialize_bucketed(df: DataFrame, key: str, n_buckets: int) -> DataFrame:
    """Materialize ``df`` bucketed by ``key``, so downstream joins and aggregations on it avoid a shuffle.

    Each task keeps one file open per bucket, so the write needs no sort or shuffle. Above ``MAX_OPEN_BUCKETS``
    this would create too many files, so the rows are repartitioned first.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "buckets")
    view_name = f"tillworks_{uuid.uuid4().hex}"
    write_session = clone_session(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_BUCKETS + 1)}
    )
    output_df = df if n_buckets <= MAX_OPEN_BUCKETS else df.repartition(n_buckets, key)
    # Spark reads bucketing metadata only from the catalog, so register an external table and drop it immediately.
    table_name = f"`{spark.catalog.currentDatabase()}`.{view_name}"
    # Use positional column names because some catalogs reject certain names.
    safe_names = [f"c{i}" for i in range(len(df.columns))]
    output_df.toDF(*safe_names).createGlobalTempView(view_name)
    try:
        writer = write_session.table(f"global_temp.{view_name}").write.bucketBy(
            n_buckets, safe_names[df.columns.index(key)]
        )
        # Disable globbing: the same path is used to write and read, so its wildcards cannot be escaped.
        writer.option("__globPaths__", False).saveAsTable(
            table_name, format="parquet", path=path, compression="zstd"
        )
        return spark.table(table_name).toDF(*df.columns)
    finally:
        spark.catalog.dropGlobalTempView(view_name)
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def drop_materialized(*tables: DataFrame) -> None:
    """Delete the files backing tables returned by ``materialize``. The tables must not be read afterwards."""
    for table in tables:
        _materialized_paths.pop(table).remove()


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``. Unlike ``materialize``, this preserves partitioning and row order."""
    folder = shared_folder(df.sparkSession)
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return df.checkpoint()


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that small ones don't leave the cluster idle."""
    with ThreadPoolExecutor(MAX_PARALLEL_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
