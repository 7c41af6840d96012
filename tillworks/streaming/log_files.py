"""Tail rolled log files in place: BASE/CLUSTER_ID/driver/STREAM, then STREAM.1, STREAM.2 and so on.

Each file is read once, so it must be complete when it appears. A log store is a directory with one subdirectory per
base path, such as a mount or mirror of it. Base paths and cluster ids are URL-encoded in directory names.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    try_url_decode,
    url_encode,
)

from tillworks.functions.times import timestamp_ntz_literal
from tillworks.operators.joins import skewed_join
from tillworks.plans.runs.outcomes import (
    DEFAULT_LOG_BASE,
    LOG_FOLDER,
    LOG_STREAMS,
    run_locations,
)
from tillworks.scratch import materialize
from tillworks.sources.trees import ANY_FOLDER, stream_files, stream_lines
from tillworks.streaming.jobs import StreamJob
from tillworks.streaming.logs import LOG_SCHEMA, LogFollower

LOG_NAME_PATTERN = rf"({'|'.join(LOG_STREAMS)})(?:\.([0-9]+))?"
# Matches the end of a log path, capturing the base directory, cluster directory, stream and roll number.
LOG_PATH_PATTERN = rf"([^/]*)/([^/]+)/{LOG_FOLDER}/{LOG_NAME_PATTERN}\z"
BASE, CLUSTER, STREAM, ROLL = range(1, 5)
FILE_ALLOWED_LATENESS = timedelta(minutes=10)


def safe_folder_name(text: Column) -> Column:
    """Encode text as a directory name that Spark readers will not treat as hidden or as a glob pattern."""
    encoded = replace(url_encode(text), lit("*"), lit("%2A"))
    return regexp_replace(regexp_replace(encoded, "^_", "%5F"), r"^\.", "%2E")


def location_folder() -> Column:
    """Build the directory path for ``logs_base`` and ``cluster_id``, relative to the log store."""
    return concat_ws(
        "/",
        safe_folder_name(concat("logs_base", lit("/"))),
        safe_folder_name(col("cluster_id")),
    )


def _extract_path_part(group: int) -> Column:
    return regexp_extract(substring_index("path", "/", -4), LOG_PATH_PATTERN, group)


def tail_logs(spark: SparkSession, base_path: str) -> DataFrame:
    """Stream (cluster_id, stream, line) from the logs under ``base_path``, which need not exist yet.

    Lines end with LF or CRLF; a lone CR is preserved. Files must be rolled on line boundaries. For line numbers,
    or files split at arbitrary offsets, see ``follow_run_logs``.
    """
    lines = stream_lines(spark, base_path, [ANY_FOLDER, LOG_FOLDER], LOG_NAME_PATTERN)
    cluster_id = coalesce(
        try_url_decode(_extract_path_part(CLUSTER)), _extract_path_part(CLUSTER)
    )
    line = regexp_replace("line", r"\r\z", "")
    parsed = lines.select(
        cluster_id.alias("cluster_id"),
        _extract_path_part(STREAM).alias("stream"),
        line.alias("line"),
    )
    return parsed.filter(col("stream") != "")


class RolledLogs(StreamJob):
    """Appends lines from ``tail_logs`` to a table exactly once, even across restarts."""

    def __init__(self, spark: SparkSession, store_dir: str):
        super().__init__(spark, store_dir)
        self.lines = self.table("lines", f"{LOG_SCHEMA}, line string, batch_id bigint")

    def on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append lines from new files. A replayed batch may contain extra files; only its new lines are written."""
        lines = batch_df.withColumn("batch_id", lit(batch_id).cast("long"))
        is_current_batch = col("batch_id") == batch_id
        # Versions are never empty, so checking the latest one is enough to detect an already written batch.
        if (
            not self.lines.written_in(self.lines.last_version())
            .filter(is_current_batch)
            .isEmpty()
        ):
            lines = materialize(
                lines.exceptAll(self.lines.read().filter(is_current_batch))
            )
        if not lines.isEmpty():
            self.lines.append(lines)

    def read(self) -> DataFrame:
        """Return (cluster_id, stream, line) for every line ingested so far."""
        return self.lines.read().drop("batch_id")


class LogFileFollower(LogFollower):
    """Treats each rolled file as a chunk. A cluster may log to several base paths, so its directory is its id."""

    def transform(self, files: DataFrame) -> DataFrame:
        """Convert files to chunks, using the modification time as the event time."""
        since_epoch = col("modified_us") * lit(timedelta(microseconds=1))
        chunks = files.select(
            concat_ws("/", _extract_path_part(BASE), _extract_path_part(CLUSTER)).alias(
                "cluster_id"
            ),
            _extract_path_part(STREAM).alias("stream"),
            coalesce(_extract_path_part(ROLL).try_cast("long"), lit(-1)).alias("seq"),
            (timestamp_ntz_literal("1970-01-01") + since_epoch).alias("ts"),
            col("content").alias("bytes"),
        )
        return chunks.filter(col("stream") != "")

    def on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process the micro-batch only if it contains new files."""
        if not batch_df.isEmpty():
            super().on_batch(batch_df, batch_id)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append every batch, since even a replay may contain new files. Chunks are deduplicated downstream."""
        self.arrivals.append(self.arranged(batch_df))


def follow_run_logs(
    polls: DataFrame,
    log_store: str,
    store_dir: str,
    default_base: str = DEFAULT_LOG_BASE,
    drain: bool = False,
    settle: timedelta = FILE_ALLOWED_LATENESS,
) -> DataFrame:
    """Ingest new files from a log store and return all lines so far as (logs_base, cluster_id, stream, line_no, line).

    The result covers the log locations referenced in ``polls``, deduplicated across runs. A log may appear before or
    after the poll that references it. Calls with the same ``store_dir`` resume from its checkpoint and write each line
    once. Set ``drain`` on the final call to flush unterminated lines and lines still within the allowed lateness.
    """
    spark = polls.sparkSession
    files = stream_files(
        spark, log_store, [ANY_FOLDER, ANY_FOLDER, LOG_FOLDER], LOG_NAME_PATTERN
    )
    lines = LogFileFollower(spark, store_dir, settle).resume(files, drain=drain)
    locations = (
        run_locations(polls, default_base)
        .drop("run_id")
        .distinct()
        .withColumn("folder", location_folder())
    )
    joined = skewed_join(
        lines.withColumnRenamed("cluster_id", "folder"),
        materialize(locations),
        "folder",
    )
    return joined.select("logs_base", "cluster_id", "stream", "line_no", "line")
