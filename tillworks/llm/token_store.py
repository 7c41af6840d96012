"""Parquet store of training token ids, with random access by document or token range.

A store is a directory with two tables. ``tokens`` has one file per shard, sorted by ascending document id:
doc_id, shard, n_tokens, shard_start and shard_end (token offsets within the shard), and the array token_ids.
``shards`` is the manifest. It is written last and records each shard's file, document id range and global token
offset. Selective reads consult it first and open only the matching shard files.

Row groups and pages have a configured size, and Parquet page indexes record each page's min and max. Document ids
and offsets are sorted, so filters on them skip irrelevant pages, and count queries never read the token ids.
"""

from codecs import charmap_decode
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    least,
    lit,
    spark_partition_id,
    xxhash64,
)
from tokenizers import Tokenizer

from tillworks.llm.words import (
    BYTE_CHARACTERS,
    encode_by_word,
    read_tokenizer,
    utf8_bytes,
)
from tillworks.llm.workers import value_offsets, prepare_workers, iter_slices
from tillworks.sources import filesystem

WORD_CACHE_BYTES = 32 * 1024 * 1024
TOKEN_IDS_TYPE = pa.list_(pa.int32())
ENCODED_SCHEMA = (
    "doc_id long, n_tokens long, shard_start long, shard_end long, token_ids array<int>"
)
TOKENS_SCHEMA = f"{ENCODED_SCHEMA}, shard int"
SHARDS_SCHEMA = "shard int, file string, first_id long, last_id long, n_docs long, n_tokens long, offset long"

# Parquet writer options per token id encoding. With dictionaries disabled, the v2 writer delta-encodes integers.
ENCODINGS = {
    "dictionary": {"parquet.enable.dictionary": "true", "parquet.writer.version": "v1"},
    "delta": {"parquet.enable.dictionary": "false", "parquet.writer.version": "v2"},
}


@dataclass(frozen=True)
class FileLayout:
    """Parquet encoding and sizing settings. A page is the smallest unit that a selective read fetches."""

    encoding: str = "dictionary"
    row_group_bytes: int = 32 * 1024 * 1024
    page_bytes: int = 256 * 1024
    page_rows: int = 256
    compression: str = "snappy"

    def options(self) -> dict[str, str | int]:
        """Return the options for Spark's Parquet writer."""
        if self.encoding not in ENCODINGS:
            raise ValueError(f"The encoding must be one of {sorted(ENCODINGS)}")
        return {
            **ENCODINGS[self.encoding],
            "compression": self.compression,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # A single row can fill a page, so check the page size far more often than the default.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 16,
        }


class _CachingEncoder:
    """Text encoder backed by the tokenizers library, with a per-word cache of up to ``WORD_CACHE_BYTES``."""

    def __init__(self, tokenizer_json: str):
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenize = tokenizer.model.tokenize
        self._added = {
            token.content.encode(): [token_id]
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], TOKEN_IDS_TYPE)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        return encode_by_word(texts, self._added, self._encode_words)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        # Build the hash table on this slice's words (the small side) and probe it with the larger cache.
        word_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        cache_misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(cache_misses)
        )
        self._words = pa.concat_arrays([self._words, cache_misses])
        self._ids = pa.concat_arrays([self._ids, self._ask_library(cache_misses)])
        ids = self._ids.take(cache_indices)
        if self._words.nbytes + self._ids.nbytes > WORD_CACHE_BYTES:
            self._words, self._ids = words, ids
        return ids

    def _ask_library(self, words: pa.Array) -> pa.ListArray:
        ids, offsets = [], [0]
        for word in words.to_numpy(zero_copy_only=False):
            byte_level_word, _ = charmap_decode(word, "strict", BYTE_CHARACTERS)
            ids += self._added.get(word) or [
                token.id for token in self._tokenize(byte_level_word)
            ]
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(
            np.array(offsets, np.int32), np.array(ids, np.int32)
        )


_get_encoder = lru_cache(maxsize=1)(_CachingEncoder)


def _encode_shard(
    batches: Iterator[pa.RecordBatch], tokenizer_json: str, eos_token_id: int
) -> Iterator[pa.RecordBatch]:
    encode = _get_encoder(tokenizer_json)
    token_offset = 0
    for batch in batches:
        row_offset = 0
        for texts in iter_slices(batch["text"]):
            token_lists = encode(texts)
            ids = np.insert(
                token_lists.flatten().to_numpy(),
                value_offsets(token_lists)[1:],
                eos_token_id,
            )
            offsets = value_offsets(token_lists) + np.arange(len(token_lists) + 1)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].slice(row_offset, len(texts)),
                    "n_tokens": np.diff(offsets),
                    "shard_start": token_offset + offsets[:-1],
                    "shard_end": token_offset + offsets[1:],
                    "token_ids": pa.ListArray.from_arrays(
                        offsets.astype(np.int32), ids
                    ),
                }
            )
            row_offset = row_offset + len(texts)
            token_offset = token_offset + len(ids)


def write_tokens(
    docs: DataFrame,
    store_dir: str,
    eos_token_id: int,
    tokenizer_file: str | None = None,
    layout: FileLayout = FileLayout(),
) -> None:
    """Tokenize each row's full text, append ``eos_token_id``, and write a new store. Never overwrites a store.

    Null text is treated as empty and yields only the EOS token. Null ids sort first. Rows with duplicate ids are all
    written, ordered by text hash. Empty input yields an empty store. The shard count is at most the number of
    shuffle partitions. Rows are sorted before encoding so that each text is encoded only once.
    """
    spark = docs.sparkSession
    options = layout.options()
    prepare_workers(spark)
    tokenizer = spark.sparkContext.broadcast(read_tokenizer(tokenizer_file))
    sort_keys = [col("doc_id"), xxhash64("text")]
    texts = docs.select(col("doc_id").cast("long"), utf8_bytes().alias("text"))
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    encoded = sorted_texts.mapInArrow(
        lambda batches: _encode_shard(batches, tokenizer.value, eos_token_id),
        ENCODED_SCHEMA,
    )
    sharded = encoded.withColumn("shard", spark_partition_id())
    sharded.write.options(**options, maxRecordsPerFile=0).parquet(
        filesystem.join(store_dir, "tokens")
    )

    tokens = _read_store_table(spark, store_dir, "tokens", TOKENS_SCHEMA)
    shards = tokens.groupBy("shard", col("_metadata.file_name").alias("file")).agg(
        F.min("doc_id").alias("first_id"),
        F.max("doc_id").alias("last_id"),
        count("*").alias("n_docs"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    offset = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    shards.withColumn("offset", offset).write.parquet(
        filesystem.join(store_dir, "shards")
    )


def _read_store_table(
    spark: SparkSession, store_dir: str, table: str, schema: str
) -> DataFrame:
    path = filesystem.join(store_dir, table)
    if not filesystem.has_success_marker(spark, path):
        raise FileNotFoundError(f"{store_dir} holds no finished token store")
    return spark.read.schema(schema).parquet(filesystem.escape_glob(path))


def _with_start_offsets(tokens: DataFrame, shards: DataFrame) -> DataFrame:
    """Compute each document's global ``start`` offset. The broadcast side has only one row per shard."""
    joined = tokens.join(broadcast(shards.select("shard", "offset")), "shard")
    return joined.select(
        "doc_id",
        (col("offset") + col("shard_start")).alias("start"),
        "n_tokens",
        "token_ids",
    )


def read_tokens(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read the store as (doc_id, start, n_tokens, token_ids), where ``start`` is the global token offset."""
    return _with_start_offsets(
        _read_store_table(spark, store_dir, "tokens", TOKENS_SCHEMA),
        _read_store_table(spark, store_dir, "shards", SHARDS_SCHEMA),
    )


def _select_shards(
    spark: SparkSession, store_dir: str, predicate: Column
) -> tuple[DataFrame, DataFrame, list[Row]]:
    """Return the tokens of shards matching ``predicate``, the filtered manifest, and its rows sorted by shard."""
    shards = _read_store_table(spark, store_dir, "shards", SHARDS_SCHEMA).filter(
        predicate
    )
    shard_rows = sorted(shards.select("shard", "file", "offset").collect())
    paths = [
        filesystem.escape_glob(filesystem.join(store_dir, "tokens", shard.file))
        for shard in shard_rows
    ]
    return spark.read.schema(TOKENS_SCHEMA).parquet(*paths), shards, shard_rows


def read_documents(
    spark: SparkSession, store_dir: str, first_id: int, last_id: int
) -> DataFrame:
    """Like ``read_tokens``, but only for document ids in ``[first_id, last_id]``. Null ids never match."""
    tokens, shards, _ = _select_shards(
        spark, store_dir, (col("first_id") <= last_id) & (col("last_id") >= first_id)
    )
    return _with_start_offsets(
        tokens.filter(col("doc_id").between(first_id, last_id)), shards
    )


def read_token_range(
    spark: SparkSession, store_dir: str, start: int, end: int
) -> DataFrame:
    """Like ``read_tokens``, but only for token offsets in ``[start, end)``. Boundary documents are trimmed."""
    overlaps_range = (col("offset") < end) & (col("offset") + col("n_tokens") > start)
    tokens, shards, shard_rows = _select_shards(spark, store_dir, overlaps_range)
    if not shard_rows or start >= end:
        return _with_start_offsets(tokens, shards).limit(0)

    # Compare stored columns with literals so that the predicates are pushed down to the page indexes.
    shard = col("shard")
    first = shard_rows[0]
    last = shard_rows[-1]
    after_start = (shard > first.shard) | (
        (shard == first.shard) & (col("shard_end") > start - first.offset)
    )
    before_end = (shard < last.shard) | (
        (shard == last.shard) & (col("shard_start") < end - last.offset)
    )
    docs = _with_start_offsets(tokens.filter(after_start & before_end), shards)
    low = greatest("start", lit(start))
    high = least(col("start") + col("n_tokens"), lit(end))
    ids = F.slice(
        "token_ids", (low - col("start") + 1).cast("int"), (high - low).cast("int")
    )
    return docs.select(
        "doc_id",
        low.alias("start"),
        (high - low).alias("n_tokens"),
        ids.alias("token_ids"),
    )
