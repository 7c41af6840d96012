"""Decode log chunks, compute their byte offsets, and archive the logs in segments of bounded size.

A log consists of the deduplicated chunks of one cluster and stream, ordered by ``seq``. No step collects a
whole log into a single row or task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count_if,
    crc32,
    explode,
    expr,
    greatest,
    length,
    lit,
    nullif,
    octet_length,
    replace,
    sequence,
    substring,
    when,
)

from tillworks.functions.binary import (
    next_utf8_boundary,
    crc_shift,
    is_base64,
    try_decode_base64,
    decode_utf8,
)
from tillworks.functions.columns import ColumnNames, as_list
from tillworks.operators.ordered import OrderedGroups
from tillworks.scratch import run_in_parallel
from tillworks.sources import filesystem
from tillworks.sources.sinks import table_sink

LOG_KEY = ("cluster_id", "stream")
CHUNK_WEIGHT = 20
SEGMENT_BYTES = 1 << 20
MAX_CONTINUATION_BYTES = 3
REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"


def decode_chunk_data(chunks: DataFrame) -> DataFrame:
    """Replace ``data`` with decoded ``bytes`` and a ``status`` of ok, empty or invalid. Only ok chunks have any bytes."""
    is_empty = coalesce("data", lit("")) == ""
    status = (
        when(is_empty, "empty")
        .when(is_base64("data", col("bytes")), "ok")
        .otherwise("invalid")
    )
    decoded = (
        chunks.withColumn("bytes", try_decode_base64("data"))
        .withColumn("status", status)
        .drop("data")
    )
    return decoded.withColumn(
        "bytes", when(col("status") == "ok", col("bytes")).otherwise(lit(b""))
    )


def order_log_chunks(
    chunks: DataFrame, keys: ColumnNames = LOG_KEY, order_by: ColumnNames = "seq"
) -> OrderedGroups:
    """Group and order chunks by log. Each chunk costs as much to process as ``CHUNK_WEIGHT`` ordinary rows."""
    return OrderedGroups(chunks, keys, order_by, row_weight=CHUNK_WEIGHT)


def chunk_offsets(chunks: DataFrame) -> DataFrame:
    """Compute the byte offset and size of every distinct chunk. Only sizes are shuffled, not the payload."""
    sizes = decode_chunk_data(chunks).select(
        *LOG_KEY, "seq", "status", octet_length("bytes").cast("long").alias("n_bytes")
    )
    with_offsets = order_log_chunks(chunks).scan(
        sizes, sums={"start_offset": col("n_bytes")}, drop_copies=True
    )
    return with_offsets.select(*LOG_KEY, "seq", "status", "start_offset", "n_bytes")


def decode_log_chunks(
    chunks: DataFrame,
    keys: ColumnNames = LOG_KEY,
    order_by: ColumnNames = "seq",
    segment_bytes: int = SEGMENT_BYTES,
) -> DataFrame:
    """Reassemble each log as consecutive segments of about ``segment_bytes``.

    A segment has ``segment_no``, ``start_offset``, ``n_bytes``, ``crc32``, ``n_chunks`` (chunks that start
    in it) and ``text``. Concatenating ``text`` in order gives the full log. Each segment initially overlaps
    the next by a few bytes, so both can be trimmed to the same UTF-8 character boundary.
    """
    keys, order_cols = as_list(keys), as_list(order_by)
    decoded = decode_chunk_data(chunks).select(
        *keys, *order_cols, "bytes", octet_length("bytes").alias("size")
    )

    def split_into_segments(df: DataFrame, log_groups: OrderedGroups) -> DataFrame:
        with_offsets = log_groups.scan(
            df, sums={"offset": col("size")}, drop_copies=True
        )
        return _split_overlapping_segments(with_offsets, keys, segment_bytes)

    start = when(col("segment_no") > 0, next_utf8_boundary("bytes", 0)).otherwise(0)
    stop = next_utf8_boundary("bytes", segment_bytes)
    segments = (
        order_log_chunks(chunks, keys, order_cols)
        .hot_apart(decoded, split_into_segments)
        .select(
            *keys,
            "segment_no",
            "n_chunks",
            (col("segment_no") * segment_bytes + start).alias("start_offset"),
            substring("bytes", start + 1, stop - start).alias("bytes"),
        )
    )
    derived_cols = {
        "n_bytes": octet_length("bytes").cast("long"),
        "crc32": crc32("bytes"),
        "text": decode_utf8("bytes"),
    }
    return segments.withColumns(derived_cols).drop("bytes")


def _split_overlapping_segments(
    chunks_with_offsets: DataFrame, keys: list[str], segment_bytes: int
) -> DataFrame:
    """Split each log every ``segment_bytes``. Each segment overlaps the next by ``MAX_CONTINUATION_BYTES``."""

    def segment_index(offset: str) -> Column:
        return expr(f"({offset}) div {segment_bytes}")

    spanned_segments = sequence(
        segment_index(f"greatest(offset - {MAX_CONTINUATION_BYTES}, 0)"),
        segment_index("offset + greatest(size - 1, 0)"),
    )
    start_in_chunk = col("segment_no") * segment_bytes - col("offset")
    slice_start = greatest(start_in_chunk, lit(0))
    slice_length = start_in_chunk + segment_bytes + MAX_CONTINUATION_BYTES - slice_start
    chunk_slice = nullif(
        substring("bytes", (slice_start + 1).cast("int"), slice_length.cast("int")),
        lit(b""),
    )
    return (
        chunks_with_offsets.withColumn("segment_no", explode(spanned_segments))
        .withColumn("piece", chunk_slice)
        .groupBy(*keys, "segment_no")
        .agg(
            coalesce(
                expr("listagg(piece) WITHIN GROUP (ORDER BY offset)"), lit(b"")
            ).alias("bytes"),
            count_if(segment_index("offset") == col("segment_no")).alias("n_chunks"),
        )
    )


def build_manifest(segments: DataFrame) -> DataFrame:
    """Aggregate segments into each log's total size, CRC-32 and character counts."""
    n_bytes = F.sum("n_bytes")
    shifted_crc = crc_shift(col("crc32"), -(col("start_offset") + col("n_bytes")))
    n_replaced = length("text") - length(replace("text", lit(REPLACEMENT_CHARACTER)))
    totals = segments.groupBy(*LOG_KEY).agg(
        F.sum("n_chunks").alias("n_chunks"),
        n_bytes.alias("n_bytes"),
        bit_xor(shifted_crc).alias("crc32"),
        F.sum(length("text")).alias("n_chars"),
        F.sum(n_replaced).alias("n_replaced"),
    )
    return totals.withColumn("crc32", crc_shift(col("crc32"), col("n_bytes")))


def archive_logs(chunks: DataFrame, out_dir: str) -> DataFrame:
    """Write the ``archive`` (segments, sorted by log) and ``quarantine`` tables, and return the manifest."""
    segments = decode_log_chunks(chunks).sortWithinPartitions(*LOG_KEY, "segment_no")
    invalid_chunks = chunks.filter(
        col("data").isNotNull() & ~is_base64("data")
    ).distinct()
    archived_segments, _ = run_in_parallel(
        chunks.sparkSession,
        lambda: table_sink(segments, filesystem.join(out_dir, "archive")),
        lambda: table_sink(invalid_chunks, filesystem.join(out_dir, "quarantine")),
    )
    return build_manifest(archived_segments)
