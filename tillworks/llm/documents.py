"""Shared conventions and helpers for corpus operators.

A corpus is a table with ``doc_id`` and ``text`` columns; any other columns pass through. Null text is treated as
empty. Ids may be null or duplicated, so a document is identified by its (id, text) pair, and rows with the same
pair get the same results. An output column replaces an input column of the same name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tillworks.functions.columns import ColumnOrName, verbatim

HASH_RANGE = 2**53
OVERSAMPLING_FACTOR = 1.2


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def document_key() -> Column:
    """Return ``doc``, a non-null struct key that distinguishes documents even when they share an id."""
    return struct("doc_id", xxhash64(text_or_empty()).alias("text_hash")).alias("doc")


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Expand an expensive struct expression into columns so that downstream filters don't re-evaluate it."""
    field_names = {
        name.lower() for name in docs.select(struct_col).schema[0].dataType.names
    }
    passthrough_cols = [
        verbatim(name) for name in docs.columns if name.lower() not in field_names
    ]
    return docs.select(*passthrough_cols, inline(array(struct_col)))


def join_document_attributes(docs: DataFrame, attrs: DataFrame) -> DataFrame:
    """Left join ``attrs``, which must have at most one row per ``doc``. Unmatched documents get null attributes."""
    cols = [name for name in attrs.columns if name != "doc"]
    joined = (
        docs.drop(*cols)
        .alias("corpus")
        .join(attrs.alias("facts"), document_key() == col("facts.doc"), "left")
    )
    return joined.select("corpus.*", *[f"facts.{name}" for name in cols])


def select_documents_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one unchanged row of ``docs`` per ``doc`` in ``keys``, deduplicating before the single shuffle."""
    # Cast up front: an implicit cast in the join, even just for nullability, would shuffle the texts a second time.
    join_key = document_key().cast(keys.schema["doc"].dataType).alias("doc")
    deduplicated = docs.select(join_key, struct("*").alias("row")).dropDuplicates(
        ["doc"]
    )
    return deduplicated.join(keys.select("doc"), "doc", "left_semi").select("row.*")


def deterministic_uniform(*columns: ColumnOrName) -> Column:
    """Hash the columns to a pseudorandom number in [0, 1) that is stable across task retries."""
    return pmod(xxhash64(*columns), lit(HASH_RANGE)) / HASH_RANGE


def bounded_sample(df: DataFrame, sample_key: Column, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` rows with the lowest ``deterministic_uniform`` keys. A prefilter limits the shuffle."""
    fraction = OVERSAMPLING_FACTOR * max_rows / max(1, df.count())
    return (
        df.filter(sample_key < fraction)
        .orderBy(sample_key, *df.columns)
        .limit(max_rows)
    )
