"""Document quality classifier based on an additive model over whole-text statistics.

Features cover character classes, word and line statistics, and repetition. They do not rely on word lists, so
they are language-agnostic. Scoring is a single pass with no shuffle.
"""

import string
from collections import Counter
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from tillworks.llm.additive_model import AdditiveModel, fit_additive_model
from tillworks.llm.documents import (
    bounded_sample,
    deterministic_uniform,
    text_or_empty,
    with_struct_fields,
)
from tillworks.llm.workers import map_slices

MAX_TRAINING_ROWS = 20_000
THRESHOLD = 0.5
PROSE_PUNCTUATION = ".,;:?'\"()-"

# Each class yields one feature: the fraction of a text's bytes that belong to it.
BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_ends": b"\n",
    "prose_marks": PROSE_PUNCTUATION.encode(),
    "exclamations": b"!",
    "symbols": bytes(
        ord(char) for char in string.punctuation if char not in PROSE_PUNCTUATION + "!"
    ),
    "non_ascii": bytes(range(128, 256)),
}
BYTE_CLASS_MASKS = np.array(
    [
        [byte in byte_class for byte in range(256)]
        for byte_class in BYTE_CLASSES.values()
    ],
    float,
)
FEATURES = (
    *BYTE_CLASSES,
    "byte_entropy",
    "log_words",
    "word_length",
    "short_words",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "repeated_trigrams",
    "repeated_lines",
    "sentence_lines",
)


def _compute_features(text: bytes) -> list[float]:
    """Compute the feature vector in ``FEATURES`` order. Empty text yields all zeros."""
    byte_freqs = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / max(
        1, len(text)
    )
    nonzero_freqs = byte_freqs[byte_freqs > 0]
    words = text.lower().split()
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    word_counts = Counter(words)
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    n_words = max(1, len(words))
    n_lines = max(1, len(lines))
    n_trigrams = max(0, len(words) - 2)
    return [
        *BYTE_CLASS_MASKS @ byte_freqs,
        -nonzero_freqs @ np.log2(nonzero_freqs),
        np.log1p(len(words)),
        word_lengths.sum() / n_words,
        np.count_nonzero(word_lengths <= 3) / n_words,
        len(word_counts) / n_words,
        (max(word_counts.values(), default=1) - 1) / n_words,
        sum(map(eq, words, words[1:])) / n_words,
        (n_trigrams - len(set(zip(words, words[1:], words[2:])))) / n_words,
        (len(lines) - len(set(lines))) / n_lines,
        sum(line.endswith((b".", b"?", b'"')) for line in lines) / n_lines,
    ]


def text_features(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text and columns in ``FEATURES`` order."""
    return np.array([_compute_features(text) for text in texts.to_pylist()]).reshape(
        -1, len(FEATURES)
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = MAX_TRAINING_ROWS,
) -> AdditiveModel:
    """Fit a binary classifier on a sample of at most ``max_rows`` labels, joined to ``docs`` on ``doc_id``.

    ``max_rows`` also caps the rows broadcast and collected, and text is never shuffled. Labels other than 0 or 1,
    including nulls, are ignored, and conflicting labels for an id resolve to 0. With no labels, every score is 0.5.
    """
    valid_labels = labels.select(
        "doc_id", col(label_col).cast("int").alias("label")
    ).filter(col("label").isin(0, 1))
    sample = bounded_sample(
        valid_labels.groupBy("doc_id").agg(F.min("label").alias("label")),
        deterministic_uniform("doc_id"),
        max_rows,
    )
    examples = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")

    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(list(text_features(texts)), pa.list_(pa.float64()))

    features = map_slices(
        docs.sparkSession,
        extract_features,
        text_or_empty().cast("binary"),
        "array<double>",
    )
    # Deduplicate, since an id may appear in many rows. Sorting makes the model independent of the partitioning.
    featurized = examples.select(
        "doc_id", "label", features.alias("features")
    ).distinct()
    training_table = (
        featurized.orderBy(deterministic_uniform("doc_id", "features"))
        .limit(max_rows)
        .toArrow()
    )
    feature_matrix = (
        training_table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_additive_model(feature_matrix, training_table["label"].to_numpy())


def score_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= threshold``, else 0).

    Every row is scored independently on its full text. Null text is treated as empty.
    """
    return with_struct_fields(docs, _predict_quality(docs, model, threshold))


def drop_low_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter to the rows that ``score_quality`` predicts as 1, leaving them unchanged."""
    return docs.filter(_predict_quality(docs, model, threshold)["predicted"] == 1)


def _predict_quality(docs: DataFrame, model: AdditiveModel, threshold: float) -> Column:
    def predict_batch(texts: pa.Array) -> pa.Array:
        scores = model.predict(text_features(texts))
        return pa.StructArray.from_arrays(
            [scores, (scores >= threshold).astype(np.int32)], ["score", "predicted"]
        )

    return map_slices(
        docs.sparkSession,
        predict_batch,
        text_or_empty().cast("binary"),
        "score double, predicted int",
    )
