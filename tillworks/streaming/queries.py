"""Streaming job entry points. Each processes the available input in a data directory and returns its result.

Calling a job again with the same ``out_dir`` resumes from its checkpoint and reads only new files. The three jobs
that buffer for late data always return their full result, but write rows still within the allowed lateness only if
``drain`` is set. Set it on the final call. A call without ``out_dir`` cannot be resumed, so it always drains.
"""

from pyspark.sql import DataFrame, SparkSession

from tillworks.scratch import resolve_output_dir
from tillworks.sources.folders import read_folder_stream
from tillworks.sources.tables import read_table, stream_table, table_path
from tillworks.streaming.catalog import CatalogStream, DeployStream
from tillworks.streaming.logs import LogFollower
from tillworks.streaming.runs import FailureAlerts, OutcomeStream, StatusBoard
from tillworks.streaming.sales import DailyCountsStream, DedupStream, ReportStream

FILES_PER_BATCH = 10_000


def _read_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return stream_table(spark, data_dir, name, FILES_PER_BATCH)


def sales_report_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally build the threshold report as sales arrive."""
    job = ReportStream(
        read_table(spark, data_dir, "clientes"), resolve_output_dir(spark, out_dir)
    )
    return job.catch_up(_read_stream(spark, data_dir, "ventas"))


def sales_daily_counts_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain daily counts and reported amounts, regardless of how late sales arrive."""
    job = DailyCountsStream(
        read_table(spark, data_dir, "clientes"), resolve_output_dir(spark, out_dir)
    )
    return job.catch_up(_read_stream(spark, data_dir, "ventas"))


def sales_dedup_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate sales and apply discounts."""
    return DedupStream(spark, resolve_output_dir(spark, out_dir)).catch_up(
        _read_stream(spark, data_dir, "ventas")
    )


def run_outcomes_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, drain: bool = False
) -> DataFrame:
    """Emit each run's outcome once it has terminated or timed out."""
    job = OutcomeStream(spark, resolve_output_dir(spark, out_dir))
    return job.resume(
        _read_stream(spark, data_dir, "run_polls"), drain=drain or out_dir is None
    )


def run_status_board_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a table of the latest status per run."""
    return StatusBoard(spark, resolve_output_dir(spark, out_dir)).catch_up(
        _read_stream(spark, data_dir, "run_polls")
    )


def failure_alerts_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, drain: bool = False
) -> DataFrame:
    """Emit one alert per failed run, including the start of its output if available."""
    job = FailureAlerts(
        read_table(spark, data_dir, "run_launches"), resolve_output_dir(spark, out_dir)
    )
    streams = [
        _read_stream(spark, data_dir, name) for name in ("run_polls", "run_outputs")
    ]
    return job.resume(*streams, drain=drain or out_dir is None)


def job_catalog_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the catalog as listing pages arrive."""
    return CatalogStream(spark, resolve_output_dir(spark, out_dir)).catch_up(
        _read_stream(spark, data_dir, "listing_pages")
    )


def deploy_specs_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deploy each spec file as it arrives."""
    job = DeployStream(
        read_table(spark, data_dir, "listing_pages"), resolve_output_dir(spark, out_dir)
    )
    skipped_files_path = table_path(job.store_dir, "overlooked_files")
    return job.catch_up(
        read_folder_stream(
            spark,
            table_path(data_dir, "spec_files"),
            FILES_PER_BATCH,
            skipped_files_path,
        )
    )


def follow_logs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, drain: bool = False
) -> DataFrame:
    """Tail all cluster logs, emitting each line once and flushing buffered lines on the final call."""
    job = LogFollower(spark, resolve_output_dir(spark, out_dir))
    return job.resume(
        _read_stream(spark, data_dir, "log_chunks"), drain=drain or out_dir is None
    )
