"""Small test corpora. All texts are synthetic."""

import hashlib
import random

from tests.helpers import create_df

LONG_TEXT = " ".join(
    f"Word{n % 9973} é{n % 7}" + "\n" * (n % 13 == 0) for n in range(40_000)
)

# Covers null, empty, blank, unusual and very long texts, ties, duplicate rows, and null and duplicate ids.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, "The same words, in the same order, twice."),
    (5, "The same words, in the same order, twice."),
    (5, "The same words, in the same order, twice."),
    (6, "One id with a first text"),
    (6, "and with a second"),
    (None, "The same words, in the same order, twice."),
    (None, "A text without an id"),
    (-7, "ÉCOLE école İ ß 😀\x00\u00a0x\u2028y 123"),
    (2**62, "12 + 34"),
    (8, LONG_TEXT),
    (9, LONG_TEXT),
    (10, LONG_TEXT[:-1] + "!"),
]

# Names that collide with the operators' intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = [
    "doc",
    "row",
    "facts",
    "corpus",
    "content",
    "bytes",
    "name",
    "label",
    "count",
    "line",
    "a.b",
]


def create_corpus(spark, rows, extra_columns=()):
    """Create a (doc_id, text) DataFrame with three partitions, setting each extra column to the literal 'extra'."""
    extra_exprs = [f"'extra' AS `{name}`" for name in extra_columns]
    return (
        create_df(spark, list(rows), "doc_id bigint, text string")
        .repartition(3)
        .selectExpr("*", *extra_exprs)
    )


def create_edge_case_corpus(spark, *output_columns):
    return create_corpus(
        spark, EDGE_CASE_ROWS, [*CONFLICTING_COLUMN_NAMES, *output_columns]
    )


def generate_prose(
    rng: random.Random,
    n_words,
    syllables=("ta", "ne", "ri", "so", "ku", "len", "mar", "do", "vi", "pe"),
):
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return (
        " ".join(
            word + rng.choice([""] * 12 + [",", "."]) for word in words
        ).capitalize()
        + "."
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()
