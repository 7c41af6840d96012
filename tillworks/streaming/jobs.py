"""Base classes for streaming jobs: checkpointing, versioned tables, and processing-time or available-now triggers."""

import json
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillworks.functions.columns import ColumnNames
from tillworks.scratch import scratch_scope
from tillworks.session import default_settings
from tillworks.sources import filesystem
from tillworks.sources.versioned import VersionedTable

DEFAULT_INTERVAL = "10 seconds"
DEFAULT_ALLOWED_LATENESS = timedelta(days=3)

# Keep state on disk instead of the JVM heap. Row count metrics are off because they cost an extra read per write.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

BatchHandler = Callable[[DataFrame, int], None]


class StreamJob(ABC):
    """A streaming job that writes micro-batches as table versions, making replays idempotent.

    No watermark is set, because late rows must not be dropped. Aggregating jobs therefore keep one small
    state row per key, on disk in RocksDB unless the session configures another state store. The checkpoint
    and tables are stored in ``store_dir``, and a new job on the same directory resumes where the last one stopped.
    """

    def __init__(self, spark: SparkSession, store_dir: str):
        self.spark = spark
        self.store_dir = str(store_dir)

    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming plan. It runs in update mode, so aggregations emit only the keys a batch updated."""
        (stream,) = streams
        return stream

    @abstractmethod
    def on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. The last batch may be replayed after a restart."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def follow(
        self, *streams: DataFrame, interval: str = DEFAULT_INTERVAL
    ) -> StreamingQuery:
        """Run with a processing-time trigger until the returned query is stopped."""
        return self._start(streams, self.on_batch, processingTime=interval)

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all new data with an available-now trigger and return the result."""
        self._start(streams, self.on_batch, availableNow=True).awaitTermination()
        return self.read()

    def table(self, name: str, schema: str, key: ColumnNames = ()) -> VersionedTable:
        """Return the versioned table stored in the ``name`` subdirectory of ``store_dir``."""
        return VersionedTable(
            self.spark, filesystem.join(self.store_dir, name), schema, key
        )

    def _start(
        self, streams: Sequence[DataFrame], handler: BatchHandler, **trigger
    ) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                handler(batch_df, batch_id)

        writer = (
            self.transform(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        with default_settings(self.spark, STATE_STORE_SETTINGS):
            return writer.start(
                checkpointLocation=filesystem.join(self.store_dir, "checkpoint")
            )


def force_state_commit(batch_df: DataFrame) -> None:
    """Write a replayed batch to the noop sink, since Spark only commits state for batches that are evaluated."""
    batch_df.write.format("noop").mode("append").save()


class Release(NamedTuple):
    """Bounds for one release of buffered output: batches up to ``last_batch`` and event times up to ``horizon``.

    Batches before ``first_open`` have no rows pending after this release.
    """

    version: int
    last_batch: int
    first_open: int
    clock: datetime
    horizon: datetime
    is_drain: bool


class BufferedStreamJob(StreamJob):
    """A job that buffers input because late data could change its output, such as a line number or an outcome.

    Input is persisted immediately, but output is released only once the maximum event time (``clock``) has passed
    it by the allowed lateness (``settle``). Rows within the allowed lateness therefore arrive before their output
    is written, and each output row is written once. Later rows are not dropped; they correct the earlier output.

    Subclasses define the ``arrivals`` buffer table and its event-time column, ``time_column``. A row stays
    pending until the release cutoff (``horizon``) has passed its event time by ``open_for``.
    """

    arrivals: VersionedTable
    time_column: str
    open_for = timedelta(0)

    def __init__(
        self,
        spark: SparkSession,
        store_dir: str,
        settle: timedelta = DEFAULT_ALLOWED_LATENESS,
    ):
        super().__init__(spark, store_dir)
        self.settle = settle
        self._releases_dir = filesystem.join(self.store_dir, "releases")

    @abstractmethod
    def write_release(self, release: Release, previous: Release | None) -> None:
        """Idempotently write the output that became ready since ``previous``, using the release's version."""

    @abstractmethod
    def read_after(self, release: Release, previous: Release | None) -> DataFrame:
        """Preview the result of ``read`` after ``release``, without writing the release."""

    def arranged(self, batch_df: DataFrame) -> DataFrame:
        """Prepare a micro-batch for storage in ``arrivals``."""
        return batch_df

    def pending(self, release: Release, previous: Release | None) -> DataFrame:
        """Return buffered rows from new or still-open batches, avoiding a full scan on each release."""
        return self.arrivals.history(
            as_of=release.last_batch, since=previous.first_open if previous else 0
        )

    def on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Buffer the micro-batch, then release output whose allowed lateness has elapsed."""
        self._store(batch_df, batch_id)
        self._release(drain=False)

    def catch_up(self, *streams: DataFrame, drain: bool = True) -> DataFrame:
        """Process all available data. ``drain`` also flushes pending rows; disable it if more data is expected."""
        self._start(streams, self._store, availableNow=True).awaitTermination()
        with scratch_scope(self.spark):
            self._release(drain)
        return self.read()

    def resume(self, *streams: DataFrame, drain: bool = False) -> DataFrame:
        """Process all available data and return the result as if the input were complete.

        Without ``drain``, rows still within the allowed lateness are included in the result but not written, since
        late data may still change them.
        """
        committed = self.catch_up(*streams, drain=drain)
        previous, _ = self._last_two_releases()
        return (
            committed
            if drain or not previous
            else self.read_after(self._next_release(previous, drain=True), previous)
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.arrivals.append(self.arranged(batch_df), batch_id):
            force_state_commit(batch_df)

    def _release(self, drain: bool) -> None:
        """Write the next release, logging its bounds first so an interrupted write is retried with the same bounds."""
        previous, second_last = self._last_two_releases()
        if previous:
            self.write_release(previous, second_last)
        if release := self._next_release(previous, drain):
            record = json.dumps(release._asdict(), default=datetime.isoformat)
            filesystem.write_text(
                self.spark,
                filesystem.join(self._releases_dir, f"{release.version:010d}"),
                record,
            )
            self.write_release(release, previous)

    def _next_release(self, previous: Release | None, drain: bool) -> Release | None:
        """Return the next release's bounds, or None if no row has an event time yet. Bounds never decrease."""
        timestamped = self.arrivals.history(
            since=previous.first_open if previous else 0
        ).dropna(subset=self.time_column)
        max_time_by_batch = dict(
            timestamped.groupBy("version").agg(F.max(self.time_column)).collect()
        )
        if not max_time_by_batch:
            return None
        # The batch with the latest event time is always open, so this is the global maximum.
        max_event_time = max(max_time_by_batch.values())
        horizon = max_event_time if drain else max_event_time - self.settle
        if previous:
            horizon = max(horizon, previous.horizon)
        first_open = min(
            batch_id
            for batch_id, max_time in max_time_by_batch.items()
            if max_time >= horizon - self.open_for
        )
        version = previous.version + 1 if previous else 0
        return Release(
            version,
            self.arrivals.last_version(),
            first_open,
            max_event_time,
            horizon,
            drain,
        )

    def _last_two_releases(self) -> tuple[Release | None, Release | None]:
        """Return the last two releases, newest first. Truncated records were never applied and are skipped."""
        names = filesystem.iter_names_descending(self.spark, self._releases_dir)
        records = (
            filesystem.read_text(self.spark, filesystem.join(self._releases_dir, name))
            for name in names
        )
        releases = (
            _parse_release(record) for record in records if record.endswith("}")
        )
        return next(releases, None), next(releases, None)


def _parse_release(text: str) -> Release:
    fields = json.loads(text)
    return Release(
        **fields
        | {name: datetime.fromisoformat(fields[name]) for name in ("clock", "horizon")}
    )
