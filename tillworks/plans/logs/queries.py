"""Log queries over a data directory. Queries that write files put them under ``out_dir``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillworks.plans.logs import chunks, lines, slices, templates
from tillworks.plans.runs.outcomes import failed_runs
from tillworks.scratch import resolve_output_dir
from tillworks.sources.tables import read_table

# Phrases that jobs log when their input is incomplete or missing.
MISSING_DATA_PHRASES = ("VALORES VACÍOS", "no existe")


def _read_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_chunks")


def _read_failed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return failed_runs(read_table(spark, data_dir, "run_polls"))


def log_chunk_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chunk's starting byte offset, so that reading can resume from any chunk."""
    return chunks.chunk_offsets(_read_chunks(spark, data_dir))


def log_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full text of every log as consecutive segments."""
    return chunks.decode_log_chunks(_read_chunks(spark, data_dir))


def log_reassembly(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive the text of every log and return a manifest for verifying the archive."""
    return chunks.archive_logs(
        _read_chunks(spark, data_dir), resolve_output_dir(spark, out_dir)
    )


def log_search(
    spark: SparkSession, data_dir: str, phrases: Sequence[str] = MISSING_DATA_PHRASES
) -> DataFrame:
    """Search all logs for ``phrases`` and return each match with its previous and next line."""
    return lines.search_logs(_read_chunks(spark, data_dir), phrases)


def log_error_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group warnings and errors by message signature, with line and cluster counts."""
    return lines.error_signatures(lines.log_lines(_read_chunks(spark, data_dir)))


def failed_run_log_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last 20 stderr lines of each failed run."""
    return lines.stderr_tails(
        _read_failed_runs(spark, data_dir), _read_chunks(spark, data_dir)
    )


def run_log_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first line, last line and line count of each run's stdout and stderr, regardless of outcome."""
    return slices.run_slices(
        read_table(spark, data_dir, "run_polls"), _read_chunks(spark, data_dir)
    )


def log_template_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine message templates and flag the rare or new ones that correlate with failed runs."""
    return templates.mine_templates(
        _read_chunks(spark, data_dir), _read_failed_runs(spark, data_dir)
    )
