"""Build numbered log lines from chunks, and search and aggregate them.

The bytes after a chunk's last line feed are merged with the chunk that completes that line. The resulting blocks
contain complete lines, so they can be decoded and split independently, and only blocks are shuffled.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    element_at,
    expr,
    get,
    inline,
    lit,
    octet_length,
    posexplode_outer,
    regexp_extract,
    replace,
    size,
    struct,
    substring,
    when,
)

from tillworks.functions.binary import (
    after_last_line_feed,
    count_line_feeds,
    decode_utf8,
)
from tillworks.functions.names import name_contains
from tillworks.functions.text import mask_digits
from tillworks.functions.times import MICROS_PER_SECOND, epoch_micros, plus_seconds
from tillworks.operators.joins import skewed_join
from tillworks.operators.ordered import OrderedGroups
from tillworks.operators.ranges import top_k_in_ranges
from tillworks.plans.logs.chunks import LOG_KEY, decode_chunk_data, order_log_chunks
from tillworks.plans.runs.outcomes import DEFAULT_TIMEOUT_S
from tillworks.scratch import materialize

TAIL_LINES = 20
LAST_READ_DELAY_S = 10
WARN_ERROR_REGEX = r"(?s)\A[^ ]++ (WARN|ERROR) [^ ]+: (.*)\z"


def build_line_blocks(
    chunks: DataFrame, logs: OrderedGroups, resume_state: DataFrame | None = None
) -> DataFrame:
    """Regroup chunks with ``seq``, ``ts`` and ``bytes`` into blocks of complete lines.

    Each block has ``lines_before``, ``bytes``, and the seq and ts of its ``first`` and ``last`` chunk. Only a
    log's final block can lack a trailing line feed. To resume partially read logs, ``resume_state`` provides
    each log's last ``seq``, its line feed count so far (``n_feeds``) and the ``bytes`` after its last line feed.
    """
    counted = chunks.select(
        *LOG_KEY, "seq", "ts", "bytes", count_line_feeds("bytes").alias("n_feeds")
    )
    if resume_state is not None:
        counted = counted.unionByName(resume_state, allowMissingColumns=True)
    return logs.hot_apart(counted, _regroup_chunks)


def _regroup_chunks(counted: DataFrame, logs: OrderedGroups) -> DataFrame:
    with_offsets = logs.scan(
        counted, sums={"n_before": col("n_feeds")}, drop_copies=True
    )
    with_offsets = with_offsets.withColumn("rest", after_last_line_feed("bytes"))
    complete_lines = substring("bytes", 1, octet_length("bytes") - octet_length("rest"))
    fragments = array(
        struct(col("n_before").alias("lines_before"), complete_lines.alias("piece")),
        struct(
            (col("n_before") + col("n_feeds")).alias("lines_before"),
            col("rest").alias("piece"),
        ),
    )
    return (
        with_offsets.select(*LOG_KEY, "seq", "ts", inline(fragments))
        .filter(octet_length("piece") > 0)
        .groupBy(*LOG_KEY, "lines_before")
        .agg(
            expr("listagg(piece) WITHIN GROUP (ORDER BY seq)").alias("bytes"),
            F.min(struct("seq", "ts")).alias("first"),
            F.max(struct("seq", "ts")).alias("last"),
        )
    )


def read_blocks(chunks: DataFrame) -> DataFrame:
    """Decode a table of base64 chunks into blocks of complete lines."""
    return build_line_blocks(decode_chunk_data(chunks), order_log_chunks(chunks))


def _with_lines(blocks: DataFrame) -> DataFrame:
    """Add a ``lines`` array to each block, excluding the empty string after a trailing line feed."""
    split = blocks.withColumn(
        "parts", F.split(replace(decode_utf8("bytes"), lit("\r\n"), lit("\n")), "\n")
    )
    n_lines = size("parts") - (element_at("parts", -1) == "").cast("int")
    return split.withColumn("lines", F.slice("parts", 1, n_lines))


def explode_lines(blocks: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per line, without its LF or CRLF, with a 1-based ``line_no`` and its first chunk's ``ts``."""
    lines = _with_lines(blocks).select(
        "*", posexplode_outer("lines").alias("i", "line")
    )
    ts = when(col("i") == 0, col("first.ts")).otherwise(col("last.ts"))
    line_no = col("lines_before") + col("i") + 1
    return lines.select(
        *LOG_KEY, line_no.alias("line_no"), "line", ts.alias("ts"), *passthrough_cols
    )


def log_lines(chunks: DataFrame) -> DataFrame:
    """Return all log lines from a table of base64 chunks."""
    return explode_lines(read_blocks(chunks))


def search_logs(chunks: DataFrame, phrases: Sequence[str]) -> DataFrame:
    """Return the lines that contain any phrase (case-insensitive), each with its previous and next line.

    Context within a block is looked up by index. For context across blocks, each block emits its first and last
    line keyed by the adjacent line number, so only matches and those two boundary lines are shuffled.
    """
    lines = _with_lines(read_blocks(chunks)).select(
        "*", posexplode_outer("lines").alias("i", "text")
    )
    i = col("i")
    text = col("text")
    null_str = lit(None).cast("string")

    def build_record(
        offset: int,
        line: Column = null_str,
        before: Column = null_str,
        after: Column = null_str,
    ) -> Column:
        line_no = (col("lines_before") + i + 1 + offset).alias("line_no")
        return struct(
            line_no,
            line.alias("line"),
            before.alias("line_before"),
            after.alias("line_after"),
        )

    is_match = reduce(or_, [name_contains(text, phrase) for phrase in phrases])
    records = array(
        when(
            col("is_hit"),
            build_record(0, text, get("lines", i - 1), get("lines", i + 1)),
        ),
        when(i == 0, build_record(-1, after=text)),
        when(i == size("lines") - 1, build_record(1, before=text)),
    )
    return (
        lines.withColumn("is_hit", is_match)
        .select(*LOG_KEY, inline(records))
        .filter(col("line_no").isNotNull())
        .groupBy(*LOG_KEY, "line_no")
        .agg(
            *[F.max(name).alias(name) for name in ("line", "line_before", "line_after")]
        )
        .filter(col("line").isNotNull())
    )


def error_signatures(lines: DataFrame) -> DataFrame:
    """Group warnings and errors of the form 'TIME LEVEL MODULE: MESSAGE' by level and digit-masked message."""
    level, message = (
        regexp_extract("line", WARN_ERROR_REGEX, group) for group in (1, 2)
    )
    return (
        lines.filter(col("line").rlike(WARN_ERROR_REGEX))
        .groupBy(level.alias("log_level"), mask_digits(message).alias("signature"))
        .agg(
            count("*").alias("n_lines"),
            count_distinct("cluster_id").alias("n_clusters"),
        )
    )


def run_windows(runs: DataFrame) -> DataFrame:
    """Return each finished run's cluster and log read window, from ``low`` to ``high`` in epoch microseconds."""
    return runs.filter(
        col("cluster_id").isNotNull() & col("end_ts").isNotNull()
    ).select(
        "run_id",
        "cluster_id",
        epoch_micros("start_ts").alias("low"),
        epoch_micros(plus_seconds("end_ts", LAST_READ_DELAY_S)).alias("high"),
    )


def stderr_tails(
    runs: DataFrame, chunks: DataFrame, max_lines: int = TAIL_LINES
) -> DataFrame:
    """Return the last ``max_lines`` lines that each run's cluster wrote to stderr during the run."""
    windows = materialize(run_windows(runs))
    stderr = chunks.filter(col("stream") == "stderr")
    matched_chunks = skewed_join(
        stderr, windows.select("cluster_id").distinct(), "cluster_id", "left_semi"
    )
    lines = explode_lines(
        build_line_blocks(decode_chunk_data(matched_chunks), order_log_chunks(stderr))
    )
    points = lines.select(
        "cluster_id", "line_no", "line", epoch_micros("ts").alias("at")
    )
    max_run_micros = DEFAULT_TIMEOUT_S * MICROS_PER_SECOND
    tails = top_k_in_ranges(
        points, windows, "cluster_id", "line_no", "run_id", max_lines, max_run_micros
    )
    return tails.select("run_id", "line_no", "cluster_id", "line")
