"""Compute conversation digests from the formatted training text to verify a formatting run."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillworks.llm.chat_template import parse_turns, extract_loss_text
from tillworks.llm.workers import prepare_workers

DIGESTS_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
ROWS_PER_BATCH = 10_000
CODEC = "zstd"


def conversation_digests(parts: DataFrame) -> DataFrame:
    """Aggregate (conv_id, part, is_whole, formatted, loss_spans) into one ``DIGESTS_SCHEMA`` row per conversation.

    ``turns_sha256`` hashes role, LF, text, LF for every turn; ``loss_sha256`` hashes the unescaped text in the loss
    spans. Parts are parsed in parallel, and ``is_whole`` conversations are hashed before the shuffle. SHA-256 is
    sequential, so the parts of other conversations are compressed, shuffled and streamed through the hash in order,
    without buffering the full conversation. A part with null ``formatted`` is treated as empty.
    """
    prepare_workers(parts.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(DIGESTS_SCHEMA))

    def digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        digests = (
            _digest_conversation(*conversation)
            for conversation in groupby(rows, itemgetter("conv_id"))
        )
        while batch_rows := list(islice(digests, ROWS_PER_BATCH)):
            yield pa.record_batch(list(map(list, zip(*batch_rows))), schema=schema)

    summary = _summarize_parts(parts)
    ordered = (
        summary.mapInArrow(_compress_batches, summary.schema)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return ordered.mapInArrow(digest_batches, DIGESTS_SCHEMA)


def _summarize_parts(parts: DataFrame) -> DataFrame:
    """Compute each part's counts, plus digests if ``is_whole``. Otherwise ``texts`` holds its turns, then loss text."""
    formatted = coalesce("formatted", lit(""))
    loss_text = coalesce(extract_loss_text(formatted, col("loss_spans")), lit(""))
    parsed = parts.withColumns({"turns": parse_turns(formatted), "loss": loss_text})
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
    )
    is_whole = col("is_whole")
    return parsed.withColumn("said", array_join(lines, "")).select(
        "conv_id",
        "part",
        size("turns").alias("n_turns"),
        when(is_whole, sha2("said", 256)).alias("turns_sha256"),
        length("loss").alias("loss_chars"),
        when(is_whole, sha2("loss", 256)).alias("loss_sha256"),
        length(formatted).alias("formatted_chars"),
        when(~is_whole, array(octet_length("said"), octet_length("loss"))).alias(
            "sizes"
        ),
        when(~is_whole, concat("said", "loss").cast("binary")).alias("texts"),
    )


def _compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress ``texts``. The loss text repeats turns beyond the shuffle codec's window, but adds few bytes here."""
    for batch in batches:
        idx = batch.schema.get_field_index("texts")
        compressed = [
            None if raw is None else pa.compress(raw, CODEC, asbytes=True)
            for raw in batch[idx].to_pylist()
        ]
        yield batch.set_column(idx, "texts", pa.array(compressed, batch[idx].type))


def _digest_conversation(conv_id: int | None, parts: Iterable[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        n_turns += part["n_turns"]
        loss_chars += part["loss_chars"]
        formatted_chars += part["formatted_chars"]
        if part["texts"] is None:
            return (
                conv_id,
                n_turns,
                part["turns_sha256"],
                loss_chars,
                part["loss_sha256"],
                formatted_chars,
            )
        turn_bytes, loss_bytes = part["sizes"]
        texts = pa.decompress(
            part["texts"], turn_bytes + loss_bytes, CODEC, asbytes=True
        )
        turns_hash.update(texts[:turn_bytes])
        loss_hash.update(texts[turn_bytes:])
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
