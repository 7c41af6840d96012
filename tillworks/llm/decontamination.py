"""Detect benchmark contamination in a corpus with a word-level Aho-Corasick automaton.

Benchmark items and documents are normalised identically: A-Z is lower-cased, and words are runs of digits, letters
a-z and non-ASCII characters. Every sliding window (n-gram) of an item's words is a pattern. The automaton's symbols
are benchmark word ids, so it has one state per word rather than per character. Each text is scanned once, and its
matches are mapped back to the original character offsets. The corpus is not shuffled.

The total pattern size is checked before broadcasting. A benchmark too large for one automaton (by default, over
roughly 800,000 windows) is sharded across several, with one pass per shard; the result is the same.
"""

import math
import string
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_sort,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    flatten,
    greatest,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    translate,
    try_element_at,
    when,
    xxhash64,
)

from tillworks.functions.columns import evaluate_once
from tillworks.llm.automaton import NO_SYMBOL, Automaton
from tillworks.llm.documents import (
    document_key,
    text_or_empty,
    join_document_attributes,
    with_struct_fields,
)
from tillworks.llm.workers import (
    binary_array,
    value_bytes,
    map_slices,
    value_offsets,
    offsets_from_sizes,
)
from tillworks.scratch import materialize

WINDOW_WORDS = 13
WORDS_PER_HIT = 20
MAX_PATTERN_BYTES = 64 * 1024 * 1024
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SPACE = ord(" ")

# Lower-cases A-Z and maps every non-word byte to a space.
BYTE_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else SPACE for byte in range(256)
).lower()
SPAN_FIELDS = ("first_word", "end_word", "start", "end")
SPANS_DDL = f"array<struct<{', '.join(f'{name}: long' for name in SPAN_FIELDS)}>>"
HITS_DDL = f"n_words long, spans {SPANS_DDL}, item_ids array<string>"


def benchmark_windows(
    benchmark: DataFrame,
    text_cols: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
) -> DataFrame:
    """Return the distinct (window, item_id) pairs for all benchmark items, with the id cast to a string.

    An item's ``text_cols``, such as question and answer, are concatenated into one text. An item shorter than
    ``window_words`` yields a single window, and an item with no words yields none.
    """
    text = translate(
        concat_ws(" ", *text_cols), string.ascii_uppercase, string.ascii_lowercase
    )
    words = evaluate_once(regexp_extract_all(text, lit(WORD_PATTERN), 0))
    items = benchmark.select(
        col("item_id").cast("string"), words.alias("words")
    ).filter(size("words") > 0)
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    windows = transform(
        starts, lambda start: array_join(F.slice("words", start, window_words), " ")
    )
    return items.select(explode(windows).alias("window"), "item_id").distinct()


class _TokenizedTexts(NamedTuple):
    """The normalised words of concatenated texts, their byte ranges, and the index of each text's first word."""

    spellings: pa.Array
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def _find_runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end indices of the maximal runs of True in ``mask``, splitting runs at ``offsets``."""
    before = np.append(False, mask)
    after = np.append(mask, False)
    is_boundary = before != after
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary & after), np.flatnonzero(is_boundary & before)


def _tokenize_texts(texts: pa.Array) -> _TokenizedTexts:
    normalized = value_bytes(texts).tobytes().translate(BYTE_NORMALIZATION_TABLE)
    offsets = value_offsets(texts)
    starts, ends = _find_runs(np.frombuffer(normalized, np.uint8) != SPACE, offsets)
    words = binary_array(
        np.frombuffer(normalized.translate(None, b" "), np.uint8),
        offsets_from_sizes(ends - starts),
    )
    return _TokenizedTexts(words, starts, ends, np.searchsorted(starts, offsets))


def _build_match_spans(
    texts: pa.Array, words: _TokenizedTexts, first_idx: np.ndarray, last_idx: np.ndarray
) -> pa.Array:
    """Merge the matches from word ``first_idx`` through ``last_idx`` into per-text spans, in words and code points."""
    opened, closed = (
        np.bincount(indices, minlength=len(words.starts) + 1)
        for indices in (first_idx, last_idx + 1)
    )
    starts, ends = _find_runs(np.cumsum(opened - closed)[:-1] > 0, words.offsets)
    text_idx = np.searchsorted(words.offsets, starts, "right") - 1
    byte_offsets = np.stack(
        [value_offsets(texts)[text_idx], words.starts[starts], words.ends[ends - 1]]
    )
    continuation_bytes = np.flatnonzero(value_bytes(texts) & 0xC0 == 0x80)
    text_start, start, end = byte_offsets - np.searchsorted(
        continuation_bytes, byte_offsets
    )
    fields = [
        starts - words.offsets[text_idx],
        ends - words.offsets[text_idx],
        start - text_start,
        end - text_start,
    ]
    offsets = np.searchsorted(starts, words.offsets).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, SPAN_FIELDS)
    )


class _WindowScanner:
    """An automaton over distinct benchmark windows, with its word vocabulary and the item ids for each window."""

    def __init__(self, windows: pa.Array, item_ids: pa.ListArray):
        words = _tokenize_texts(windows)
        encoded = words.spellings.dictionary_encode()
        self._vocabulary = encoded.dictionary
        self._item_ids = item_ids
        self._automaton = Automaton(encoded.indices.to_numpy(), words.offsets)

    def hits(self, texts: pa.Array) -> pa.Array:
        """Scan the texts and return one ``HITS_DDL`` struct per text."""
        words = _tokenize_texts(texts)
        symbols = (
            pc.index_in(words.spellings, self._vocabulary)
            .fill_null(NO_SYMBOL)
            .to_numpy()
        )
        last_idx, windows = self._automaton.occurrences(symbols, words.offsets)
        spans = _build_match_spans(
            texts, words, last_idx + 1 - self._automaton.lengths[windows], last_idx
        )
        windows_by_text = (
            windows[start:end]
            for start, end in pairwise(np.searchsorted(last_idx, words.offsets))
        )
        item_ids = pa.array(map(self._items_of, windows_by_text), pa.list_(pa.string()))
        return pa.StructArray.from_arrays(
            [np.diff(words.offsets), spans, item_ids], ["n_words", "spans", "item_ids"]
        )

    def _items_of(self, windows: np.ndarray) -> list[str]:
        return (
            sorted(
                self._item_ids.take(np.unique(windows)).flatten().unique().to_pylist()
            )
            if len(windows)
            else []
        )


def _find_hits(windows: DataFrame) -> Column:
    """Return the matches of ``windows`` in the ``text`` column. The caller must check that they fit in a broadcast."""
    spark = windows.sparkSession
    patterns = (
        windows.groupBy(col("window").cast("binary"))
        .agg(collect_list("item_id"))
        .toArrow()
    )
    scanner = spark.sparkContext.broadcast(
        _WindowScanner(*(column.combine_chunks() for column in patterns.columns))
    )
    texts = make_valid_utf8(text_or_empty()).cast("binary")
    return map_slices(spark, lambda batch: scanner.value.hits(batch), texts, HITS_DDL)


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        ends = [
            greatest(last[name], span[name]).alias(name) for name in ("end_word", "end")
        ]
        merged = struct(
            last["first_word"].alias("first_word"),
            ends[0],
            last["start"].alias("start"),
            ends[1],
        )
        with_merged = array_append(F.slice(acc, 1, size(acc) - 1), merged)
        return when(last["end_word"] >= span["first_word"], with_merged).otherwise(
            array_append(acc, span)
        )

    return aggregate(array_sort(spans), array().cast(SPANS_DDL), merge_span)


def _with_hits(
    docs: DataFrame, windows: DataFrame, max_pattern_bytes: int
) -> DataFrame:
    windows = materialize(windows)
    n_bytes = (
        windows.agg(F.sum(octet_length(concat_ws(" ", "window", "item_id")))).first()[0]
        or 0
    )
    if n_bytes <= max_pattern_bytes:
        return with_struct_fields(docs, _find_hits(windows))

    n_shards = math.ceil(n_bytes / max_pattern_bytes)
    shards = (
        windows.filter(pmod(xxhash64(*windows.columns), lit(n_shards)) == i)
        for i in range(n_shards)
    )
    keyed = docs.select(document_key(), "text")
    shard_hits = [
        materialize(with_struct_fields(keyed, _find_hits(shard)).drop("text"))
        for shard in shards
    ]
    grouped = reduce(DataFrame.union, shard_hits).groupBy("doc", "n_words")
    spans = _merge_spans(flatten(collect_set("spans")))
    item_ids = array_sort(array_distinct(flatten(collect_set("item_ids"))))
    return join_document_attributes(
        docs, grouped.agg(spans.alias("spans"), item_ids.alias("item_ids"))
    )


def find_contamination(
    docs: DataFrame,
    windows: DataFrame,
    words_per_hit: int = WORDS_PER_HIT,
    max_pattern_bytes: int = MAX_PATTERN_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``spans``, ``item_ids``, ``n_hit`` and ``contaminated`` to every row.

    ``windows`` is the output of ``benchmark_windows``. ``spans`` are the maximal runs of matched words, as
    zero-based, half-open ranges of words and of the original code points. A document is contaminated if it has a
    match and at least one in ``words_per_hit`` of its words is matched. Null text has no words. An item with a null
    id still matches but is omitted from ``item_ids``, and an empty benchmark matches nothing. An automaton uses about
    three times as much memory as its patterns.
    """
    zero = lit(0).cast("long")
    n_hit = aggregate(
        "spans", zero, lambda total, span: total + span["end_word"] - span["first_word"]
    )
    contaminated = (col("n_hit") > 0) & (col("n_hit") * words_per_hit >= col("n_words"))
    hits = _with_hits(docs, windows, max_pattern_bytes)
    return hits.withColumn("n_hit", n_hit).withColumn("contaminated", contaminated)


def drop_contaminated(
    docs: DataFrame, windows: DataFrame, words_per_hit: int = WORDS_PER_HIT
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination`` and return the rest unchanged."""
    packed = docs.select("doc_id", "text", struct("*").alias("row"))
    return (
        find_contamination(packed, windows, words_per_hit)
        .filter(~col("contaminated"))
        .select("row.*")
    )
