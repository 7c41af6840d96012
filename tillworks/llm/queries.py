"""Queries that run the corpus operators on the tables in a data directory, reporting long outputs as digests."""

import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, lower, lpad, sha2, size

from tillworks.llm import bpe
from tillworks.llm.additive_model import AdditiveModel
from tillworks.llm.decontamination import benchmark_windows, find_contamination
from tillworks.llm.documents import document_key, text_or_empty
from tillworks.llm.exact_dedup import exact_duplicate_groups
from tillworks.llm.language_id import fit_language_model, identify_language
from tillworks.llm.line_dedup import dedup_lines
from tillworks.llm.quality import fit_quality_model, score_quality
from tillworks.llm.simhash import near_duplicate_groups
from tillworks.llm.token_store import read_tokens, write_tokens
from tillworks.llm.workers import map_slices, value_offsets
from tillworks.scratch import resolve_output_dir
from tillworks.sources.tables import read_table_all_columns

END_OF_DOCUMENT = 2
N_FOLDS, TEST_FOLD = 3, 1


def held_out() -> Column:
    """Flag the test fold: the third of the ids excluded from training and used to evaluate the models."""
    return (
        (crc32(col("doc_id").cast("string")) % N_FOLDS)
        .eqNullSafe(TEST_FOLD)
        .alias("held_out")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its connected component of near-duplicates."""
    groups = near_duplicate_groups(read_table_all_columns(spark, data_dir, "documents"))
    fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return groups.select("doc_id", fingerprint, "component_id", "group_size", "kept")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the ``lang`` labels of the training split."""
    docs = read_table_all_columns(spark, data_dir, "documents")
    model = fit_language_model(docs.filter(~held_out()))
    return identify_language(docs, model).select(
        "doc_id", held_out(), "lang_pred", "score"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ``kept`` flag and text digest."""
    docs = read_table_all_columns(spark, data_dir, "documents")
    digests = docs.select(
        document_key(), sha2(text_or_empty(), 256).alias("text_sha256")
    )
    return exact_duplicate_groups(docs).join(digests, "doc").drop("doc")


def train_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> AdditiveModel:
    """Fit a quality model on ``docs``, excluding the held-out labels."""
    return fit_quality_model(
        docs, read_table_all_columns(spark, data_dir, "labels").filter(~held_out())
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label."""
    docs = read_table_all_columns(spark, data_dir, "documents")
    scored = score_quality(docs, train_quality_model(spark, docs, data_dir))
    return scored.select("doc_id", held_out(), "score", "predicted")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts, and a digest of its deduplicated text."""
    deduped = dedup_lines(read_table_all_columns(spark, data_dir, "documents"))
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and summarize the matching items."""
    windows = benchmark_windows(read_table_all_columns(spark, data_dir, "benchmark"))
    contamination = find_contamination(
        read_table_all_columns(spark, data_dir, "documents"), windows
    )
    n_items = size("item_ids").cast("long").alias("n_items")
    items_digest = sha2(array_join("item_ids", ","), 256).alias("items_sha256")
    return contamination.select(
        "doc_id", "n_words", "n_hit", n_items, items_digest, "contaminated"
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store, then read back each one's offset, token count and checksum."""
    store_dir = resolve_output_dir(spark, out_dir)
    write_tokens(
        read_table_all_columns(spark, data_dir, "documents"), store_dir, END_OF_DOCUMENT
    )
    checksum = map_slices(spark, _checksums, col("token_ids"), "long")
    return read_tokens(spark, store_dir).select(
        "doc_id", "start", "n_tokens", checksum.alias("ids_crc32")
    )


def _checksums(lists: pa.Array) -> pa.Array:
    ids = lists.flatten().to_numpy().astype("<u4")
    offsets = value_offsets(lists)
    return pa.array(
        [zlib.crc32(ids[start:end]) for start, end in zip(offsets, offsets[1:])],
        pa.int64(),
    )


def encode_and_decode(docs: DataFrame) -> DataFrame:
    """Return each document's ``token_ids``, token count, and digests of the ids and the decoded text."""
    decoded = bpe.decode(bpe.encode(docs, bpe.compile_lexicon(docs)))
    return decoded.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return encode_and_decode(read_table_all_columns(spark, data_dir, "documents")).drop(
        "token_ids"
    )
