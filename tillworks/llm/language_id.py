"""Language identification with a bidirectional GRU over bytes.

Texts are split into consecutive windows of the size used in training, so one long text parallelizes as well as
many short ones. The network predicts language probabilities for every byte, and these are averaged over each
document. Inference is a single pass with no shuffle; the model is a few tens of kilobytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    create_map,
    desc,
    greatest,
    length,
    lit,
    substring,
    when,
)

from tillworks.llm import gru
from tillworks.llm.documents import deterministic_uniform, with_struct_fields
from tillworks.llm.workers import (
    value_bytes,
    map_slices,
    value_offsets,
    positions_within_groups,
)

UNDETERMINED = "und"
WINDOW_BYTES = 64
EXCERPT_BYTES = 4 * WINDOW_BYTES
MAX_TRAINING_ROWS = 20_000
HIDDEN_UNITS = 8
TRAINING_STEPS = 200
WINDOWS_PER_STEP = 64
VALUES_PER_TIMESTEP = 2**15

# Map each byte to its input symbol, case-folding A-Z to a-z.
SYMBOLS = np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.int16)
SPAN_TYPE = pa.struct(
    [("start", pa.int64()), ("end", pa.int64()), ("lang", pa.string())]
)


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A trained language classifier: its language labels and GRU weights."""

    languages: tuple[str, ...]
    weights: gru.Weights

    def _by_window(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each window's text index and predicted probabilities, one batch of windows at a time."""
        data = value_bytes(texts)
        offsets = value_offsets(texts)
        n_windows = -(-np.diff(offsets) // WINDOW_BYTES)
        text_indices = np.repeat(np.arange(len(texts)), n_windows)
        starts = offsets[text_indices] + WINDOW_BYTES * positions_within_groups(
            n_windows
        )
        ends = offsets[text_indices + 1]
        batch_size = max(
            1,
            VALUES_PER_TIMESTEP
            // (len(self.languages) + 2 * self.weights.inputs.shape[-1]),
        )
        for batch_start in range(
            0, len(text_indices) if self.languages else 0, batch_size
        ):
            batch = slice(batch_start, batch_start + batch_size)
            yield text_indices[batch], gru.predict_proba(
                self.weights, _build_windows(data, starts[batch], ends[batch])
            )

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return each text's most likely language and its probability, or ``und`` and 0 for an empty text."""
        totals = np.zeros((len(texts), 1 + len(self.languages)))
        for text_indices, probabilities in self._by_window(texts):
            np.add.at(totals[:, 1:], text_indices, probabilities.sum(axis=0).T)
        predictions = pa.array([UNDETERMINED, *self.languages]).take(
            totals.argmax(axis=1)
        )
        scores = totals.max(axis=1) / np.maximum(totals.sum(axis=1), 1)
        return pa.StructArray.from_arrays(
            [predictions, pa.array(scores.round(6))], ["lang_pred", "score"]
        )

    def spans(self, texts: pa.Array) -> pa.Array:
        """Return each text's maximal spans of consecutive bytes with the same predicted language."""
        batch_labels = [
            probs.argmax(axis=1).T[probs.any(axis=1).T]
            for _, probs in self._by_window(texts)
        ]
        spans = []
        for labels in np.split(
            np.concatenate([np.empty(0, int), *batch_labels]),
            value_offsets(texts)[1:-1],
        ):
            bounds = [
                *np.flatnonzero(np.diff(labels, prepend=-1)).tolist(),
                len(labels),
            ]
            spans.append(
                [
                    (start, end, self.languages[labels[start]])
                    for start, end in zip(bounds, bounds[1:])
                ]
            )
        return pa.array(spans, pa.list_(SPAN_TYPE))


def _build_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Build one column of symbols per start offset, padded past the end of its text."""
    positions = starts + np.arange(WINDOW_BYTES)[:, None]
    return np.where(
        positions < ends, SYMBOLS.take(data.take(positions, mode="clip")), gru.PAD
    )


def _classifiable_bytes() -> Column:
    """Return ``text`` as binary, or empty bytes if it contains no letters."""
    return when(col("text").rlike(r"\p{L}"), col("text")).otherwise("").cast("binary")


def _training_sample(
    labelled_docs: DataFrame, lang_col: str, max_rows: int
) -> pa.Table:
    """Sample (lang, excerpt) from at most ``max_rows`` distinct texts, stratified equally by language."""
    rows = labelled_docs.select(
        col(lang_col).cast("string").alias("lang"), "text"
    ).filter(col("lang").isNotNull())
    counts = rows.groupBy("lang").count().orderBy(desc("count"), "lang").take(max_rows)
    if not counts:
        return pa.table(
            {"lang": pa.array([], pa.string()), "excerpt": pa.array([], pa.binary())}
        )
    n_in_language = create_map(*[lit(value) for pair in counts for value in pair])[
        col("lang")
    ]
    sampled = rows.withColumn(
        "turn", deterministic_uniform("text") * n_in_language
    ).filter(col("turn") < max_rows / len(counts))
    texts = sampled.select("lang", "turn", _classifiable_bytes().alias("bytes")).filter(
        length("bytes") > 0
    )
    start = deterministic_uniform("bytes", "lang") * greatest(
        length("bytes") - EXCERPT_BYTES + 1, lit(1)
    )
    excerpt = substring("bytes", start.cast("int") + 1, lit(EXCERPT_BYTES))
    excerpts = texts.select("turn", "lang", excerpt.alias("excerpt")).distinct()
    return excerpts.orderBy(*excerpts.columns).limit(max_rows).drop("turn").toArrow()


def fit_language_model(
    labelled_docs: DataFrame,
    lang_col: str = "lang",
    max_rows: int = MAX_TRAINING_ROWS,
    n_units: int = HIDDEN_UNITS,
    n_steps: int = TRAINING_STEPS,
    seed: int = 0,
) -> LanguageModel:
    """Train by backpropagation through time on one excerpt from each of at most ``max_rows`` sampled rows.

    Rows with no label or no letters are ignored; if none remain, the model always predicts ``und``. The sample is
    independent of row order and partitioning. Increase ``n_units`` and ``n_steps`` for more than a few languages.
    """
    sample = _training_sample(labelled_docs, lang_col, max_rows)
    rng = np.random.default_rng(seed)
    languages, labels = np.unique(
        np.array(sample["lang"].to_pylist(), object), return_inverse=True
    )
    model = LanguageModel(
        tuple(languages), gru.init_weights(n_units, len(languages), rng)
    )
    if not len(sample):
        return model
    excerpts = sample["excerpt"].combine_chunks()
    data = value_bytes(excerpts)
    offsets = value_offsets(excerpts)

    def next_batch() -> tuple[np.ndarray, np.ndarray]:
        row_indices = rng.integers(len(sample), size=WINDOWS_PER_STEP)
        starts = offsets[row_indices]
        ends = offsets[row_indices + 1]
        window_starts = rng.integers(
            starts, np.maximum(starts, ends - WINDOW_BYTES), endpoint=True
        )
        return _build_windows(data, window_starts, ends), labels[row_indices]

    gru.train(model.weights, next_batch, n_steps)
    return model


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its mean-pooled probability ``score`` to every row, based only on its full text.

    Null texts and texts with no letters get ``und`` and 0. Ties go to the language that sorts first.
    """
    return_type = "lang_pred string, score double"
    return with_struct_fields(
        docs,
        map_slices(
            docs.sparkSession, model.predict, _classifiable_bytes(), return_type
        ),
    )


def language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_spans``, the per-byte predictions as (start, end, lang) spans. Texts with no letters have none."""
    return_type = "array<struct<start: long, end: long, lang: string>>"
    return docs.withColumn(
        "lang_spans",
        map_slices(docs.sparkSession, model.spans, _classifiable_bytes(), return_type),
    )
