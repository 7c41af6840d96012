"""Byte-level BPE encoding and decoding, with a precompiled lexicon for encoding frequent words.

One job counts words across all documents and compiles the most frequent ones, with their token ids, into a minimal
transducer that executors memory-map. Encoding looks words up in that file and falls back to exact BPE merges. The
ids match the tokenizers library regardless of the lexicon's contents, so a lexicon can be reused across corpora.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from pathlib import PurePosixPath

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    desc,
    from_json,
    get,
    lit,
    make_valid_utf8,
    transform,
)

from tillworks.functions.columns import evaluate_once
from tillworks.llm.merges import (
    SHORT_WORD_BYTES,
    Vocabulary,
    group_ids_by_word,
    vocabulary_of,
)
from tillworks.llm.transducer import Transducer, compile_transducer
from tillworks.llm.words import encode_by_word, read_tokenizer, split_words, utf8_bytes
from tillworks.llm.workers import (
    map_slices,
    value_offsets,
    prepare_workers,
    share_file,
    iter_slices,
)
from tillworks.scratch import drop_materialized, materialize

LEXICON_WORDS = 50_000


@dataclass(frozen=True, repr=False)
class Lexicon:
    """A tokenizer's JSON definition and the serialised transducer compiled with it."""

    tokenizer: str
    transducer: bytes


def word_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Return (word, count) for words short enough for a lexicon. Batches are pre-aggregated before the shuffle."""
    prepare_workers(docs.sparkSession)
    added_tokens = list(vocabulary_of(tokenizer).added_tokens)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (
            texts for batch in batches for texts in iter_slices(batch.column(0))
        ):
            words, _ = split_words(texts, added_tokens)
            counts = pa.record_batch(
                {
                    "word": words.dictionary,
                    "count": np.bincount(words.indices.to_numpy()),
                }
            )
            yield counts.filter(
                np.diff(value_offsets(words.dictionary)) <= SHORT_WORD_BYTES
            )

    partial_counts = docs.select(utf8_bytes().alias("text")).mapInArrow(
        count_words, "word binary, count long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _frequent_words(counts: DataFrame, max_words: int) -> pa.Array:
    """Return up to ``max_words`` of the most frequent words with count > 1. Ties are kept or dropped together."""
    repeated = materialize(counts.filter(col("count") > 1))
    histogram = (
        repeated.groupBy("count")
        .agg(F.count("*"))
        .orderBy(desc("count"))
        .take(max_words)
    )
    running_totals = accumulate(n_words for _, n_words in histogram)
    top_counts = [
        count
        for (count, _), n_words in zip(histogram, running_totals)
        if n_words <= max_words
    ]
    rows = (
        repeated.filter(col("count") >= top_counts[-1]).select("word").collect()
        if top_counts
        else []
    )
    drop_materialized(repeated)
    return pa.array([word for (word,) in rows], pa.binary())


def compile_lexicon(
    docs: DataFrame, tokenizer_file: str | None = None, max_words: int = LEXICON_WORDS
) -> Lexicon:
    """Compile a lexicon from up to ``max_words`` of the most frequent words. Empty input gives an empty lexicon."""
    tokenizer = read_tokenizer(tokenizer_file)
    words = _frequent_words(word_counts(docs, tokenizer), max_words)
    ids = _encode_words(words, vocabulary_of(tokenizer), None)
    return Lexicon(tokenizer, compile_transducer(words.to_pylist(), ids.to_pylist()))


def _encode_words(
    words: pa.Array, vocabulary: Vocabulary, transducer: Transducer | None
) -> pa.ListArray:
    in_lexicon, *parts = (
        transducer.look_up(words) if transducer else [np.zeros(len(words), bool)]
    )
    is_added = pc.is_in(
        words, pa.array(vocabulary.added_tokens.keys(), pa.binary())
    ).to_numpy(zero_copy_only=False)
    added_idx = np.flatnonzero(is_added & ~in_lexicon)
    parts.append(
        (
            added_idx,
            np.array(
                [vocabulary.added_tokens[words[i].as_py()] for i in added_idx], np.int64
            ),
        )
    )
    return group_ids_by_word(
        len(words),
        parts + vocabulary.merge(words, np.flatnonzero(~is_added & ~in_lexicon)),
    )


def encode(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``token_ids`` to every row without a shuffle. Does not insert special tokens, truncate or pad.

    Null text is treated as empty and yields no ids. An added token in the text, such as end-of-text, maps to its id.
    """
    spark = docs.sparkSession
    path = share_file(spark, "lexicon", ".bin", lexicon.transducer)
    spark.sparkContext.addFile(path)
    file_name = PurePosixPath(path).name
    tokenizer = spark.sparkContext.broadcast(lexicon.tokenizer)

    def encode_texts(texts: pa.Array) -> pa.Array:
        vocab = vocabulary_of(tokenizer.value)
        transducer = Transducer(SparkFiles.get(file_name))
        return encode_by_word(
            texts,
            vocab.added_tokens,
            lambda words: _encode_words(words, vocab, transducer),
        )

    return docs.withColumn(
        "token_ids", map_slices(spark, encode_texts, utf8_bytes(), "array<int>")
    )


def decode(encoded: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Decode each row's ``token_ids``, including added tokens, into a ``decoded`` text column.

    A null array is treated as empty. Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    # Latin-1 maps each byte to one character, so the tokens can be concatenated natively in Spark.
    token_strs = [
        token.decode("latin-1")
        for token in vocabulary_of(read_tokenizer(tokenizer_file)).token_bytes
    ]
    tokens = from_json(lit(json.dumps(token_strs)), "array<string>")
    joined = concat_ws(
        "", transform("token_ids", lambda token_id: get(tokens, token_id))
    )
    return encoded.withColumn(
        "decoded",
        evaluate_once(make_valid_utf8(F.encode(joined, "ISO-8859-1").cast("string"))),
    )
