"""Incrementally reassemble logs from late, duplicate and out-of-order chunks."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    greatest,
    lit,
    octet_length,
    pmod,
    substring,
    when,
    xxhash64,
)

from tillworks.functions.binary import count_line_feeds
from tillworks.functions.times import timestamp_ntz_literal
from tillworks.operators.joins import skewed_join
from tillworks.operators.keyed import upsert_rows
from tillworks.plans.logs.chunks import LOG_KEY, decode_chunk_data, order_log_chunks
from tillworks.plans.logs.lines import explode_lines, build_line_blocks
from tillworks.scratch import materialize
from tillworks.streaming.jobs import (
    DEFAULT_ALLOWED_LATENESS,
    Release,
    BufferedStreamJob,
)

LOG_SCHEMA = "cluster_id string, stream string"
CHUNK_SCHEMA = f"{LOG_SCHEMA}, seq bigint, ts timestamp_ntz, bytes binary, bucket int"
LINE_SCHEMA = f"{LOG_SCHEMA}, line_no bigint, line string"
LINE_KEY = [*LOG_KEY, "line_no"]
# ``is_owed`` is true while the cursor's partial line, stored in ``bytes``, has not been flushed by a drain.
CURSOR_SCHEMA = f"{LOG_SCHEMA}, seq bigint, n_feeds bigint, bytes binary, is_owed boolean, n_delivered bigint"
LOG_BUCKETS = 1024


class LogFollower(BufferedStreamJob):
    """Converts a stream of chunks into a table of numbered lines.

    A cursor per log tracks the last chunk, the number of complete lines and the trailing partial line, so each
    release processes only new chunks. A drain also emits the partial lines. If an out-of-order chunk arrives
    behind the cursor, only that log is reprocessed.

    The ``lines`` table is append-only, with one row per log and line number. Updates to lines that were already
    emitted go to the small ``corrections`` table.
    """

    time_column = "ts"

    def __init__(
        self,
        spark: SparkSession,
        store_dir: str,
        settle: timedelta = DEFAULT_ALLOWED_LATENESS,
    ):
        super().__init__(spark, store_dir, settle)
        self.arrivals = self.table("chunks", CHUNK_SCHEMA)
        self.lines = self.table("lines", LINE_SCHEMA)
        self.corrections = self.table("corrections", LINE_SCHEMA, LINE_KEY)
        self.cursors = self.table("cursors", CURSOR_SCHEMA, LOG_KEY)

    def transform(self, chunks: DataFrame) -> DataFrame:
        """Decode chunks once, at ingestion."""
        return decode_chunk_data(chunks)

    def arranged(self, batch_df: DataFrame) -> DataFrame:
        """Sort by a hash bucket of the log key, so single-log reads can skip data using Parquet statistics."""
        return batch_df.withColumn("bucket", _log_bucket()).sortWithinPartitions(
            "bucket"
        )

    def write_release(self, release: Release, previous: Release | None) -> None:
        """Write the lines that are ready, then advance the cursors past them."""
        if self.cursors.last_version() >= release.version:
            return
        blocks = self._due_blocks(release, previous)
        ends_with_newline = substring("bytes", -1, 1) == lit(b"\n")
        lines = explode_lines(
            blocks if release.is_drain else blocks.filter(ends_with_newline),
            "n_delivered",
        )
        is_new = col("line_no") > col("n_delivered")
        self.lines.append(lines.filter(is_new), release.version)
        if previous and not lines.filter(~is_new).isEmpty():
            self.corrections.upsert(lines.filter(~is_new), release.version)

        n_line_feeds = F.max(col("lines_before") + count_line_feeds("bytes"))
        has_partial_line = bool_or(~ends_with_newline)
        n_written = n_line_feeds + (has_partial_line & lit(release.is_drain)).cast(
            "int"
        )
        cursors = blocks.groupBy(*LOG_KEY).agg(
            F.max("last.seq").alias("seq"),
            n_line_feeds.alias("n_feeds"),
            F.max(when(ends_with_newline, lit(b"")).otherwise(col("bytes"))).alias(
                "bytes"
            ),
            (has_partial_line & lit(not release.is_drain)).alias("is_owed"),
            greatest(F.max("n_delivered"), n_written).alias("n_delivered"),
        )
        self.cursors.upsert(cursors, release.version)

    def read(self) -> DataFrame:
        """Return (cluster_id, stream, line_no, line) for every emitted line, with corrections applied."""
        if self.corrections.last_version() < 0:
            return self.lines.read()
        return upsert_rows(self.lines.read(), self.corrections.read(), LINE_KEY)

    def read_after(self, release: Release, previous: Release | None) -> DataFrame:
        """Return the emitted lines merged with those a drain would emit."""
        return upsert_rows(
            self.read(), explode_lines(self._due_blocks(release, previous)), LINE_KEY
        )

    def _due_blocks(self, release: Release, previous: Release | None) -> DataFrame:
        """Return the blocks to write, each with the number of lines already emitted for its log."""
        releasable = _filter_releasable_chunks(self.pending(release, previous), release)
        if previous is None:
            return materialize(_blocks(releasable)).withColumn("n_delivered", lit(0))
        new_chunks = materialize(self._due(releasable, previous))
        first_new_seqs = new_chunks.groupBy(*LOG_KEY).agg(
            F.min("seq").alias("first_new_seq")
        )
        cursors = (
            self.cursors.read()
            if release.is_drain
            else self.cursors.lookup(first_new_seqs)
        )
        has_pending_data = col("first_new_seq").isNotNull() | col("is_owed")
        cursors = materialize(
            cursors.join(first_new_seqs, list(LOG_KEY), "left").filter(has_pending_data)
        )
        blocks = self._continued(new_chunks, cursors, previous)
        emitted_counts = cursors.select(*LOG_KEY, "n_delivered")
        return materialize(
            skewed_join(
                blocks, emitted_counts, LOG_KEY, "left", sample_from=new_chunks
            ).fillna({"n_delivered": 0})
        )

    def _continued(
        self, new_chunks: DataFrame, cursors: DataFrame, previous: Release
    ) -> DataFrame:
        """Build the blocks after each cursor and rebuild those affected by out-of-order chunks."""
        is_out_of_order = coalesce(col("first_new_seq") < col("seq"), lit(False))
        resume_cursors = cursors.filter(~is_out_of_order).select(
            *LOG_KEY, "seq", "n_feeds", "bytes"
        )
        logs_to_reprocess = cursors.filter(is_out_of_order).select(
            *LOG_KEY, "first_new_seq"
        )
        if logs_to_reprocess.isEmpty():
            return _blocks(new_chunks, resume_cursors)
        chunks = new_chunks.unionByName(self._released(previous, logs_to_reprocess))
        blocks = skewed_join(
            _blocks(chunks, resume_cursors),
            logs_to_reprocess,
            LOG_KEY,
            "left",
            sample_from=chunks,
        )
        return blocks.filter(
            coalesce(col("last.seq") >= col("first_new_seq"), lit(True))
        ).drop("first_new_seq")

    def _due(self, releasable: DataFrame, previous: Release) -> DataFrame:
        """Return chunks newer than the previous release's cutoff, plus late chunks not already processed."""
        within_previous_cutoff = col("ts") <= timestamp_ntz_literal(previous.horizon)
        late_chunks = releasable.filter(
            within_previous_cutoff & (col("version") > previous.last_batch)
        )
        if late_chunks.isEmpty():
            return releasable.filter(~within_previous_cutoff)
        seen_keys = (
            self._released(previous, late_chunks).select(*LOG_KEY, "seq").distinct()
        )
        return releasable.filter(~within_previous_cutoff).unionByName(
            late_chunks.distinct().join(seen_keys, seen_keys.columns, "left_anti")
        )

    def _released(self, release: Release, logs: DataFrame) -> DataFrame:
        """Return all chunks for ``logs`` up to ``release``, reading only their buckets."""
        buckets = [
            bucket for (bucket,) in logs.select(_log_bucket()).distinct().collect()
        ]
        history = self.arrivals.history(as_of=release.last_batch).filter(
            col("bucket").isin(buckets)
        )
        return skewed_join(
            _filter_releasable_chunks(history, release),
            materialize(logs.select(*LOG_KEY).distinct()),
            LOG_KEY,
            "left_semi",
        )


def _log_bucket() -> Column:
    return pmod(xxhash64(*LOG_KEY), lit(LOG_BUCKETS)).cast("int")


def _filter_releasable_chunks(chunks: DataFrame, release: Release) -> DataFrame:
    return chunks.filter(
        (col("ts") <= timestamp_ntz_literal(release.horizon))
        & (octet_length("bytes") > 0)
    )


def _blocks(chunks: DataFrame, resume_cursors: DataFrame | None = None) -> DataFrame:
    return build_line_blocks(chunks, order_log_chunks(chunks), resume_cursors)
