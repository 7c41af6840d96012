"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) of word shingles.

Text is read once and never shuffled. Exact duplicates collapse to one fingerprint before any comparison.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, min_by, struct
from xxhash import xxh64_intdigest

from tillworks.llm.documents import document_key, select_documents_by_key, text_or_empty
from tillworks.llm.pigeonring import MAX_BUCKET_SIZE, find_hamming_edges
from tillworks.llm.workers import map_slices
from tillworks.operators.graph import component_labels
from tillworks.operators.joins import skewed_join
from tillworks.scratch import drop_materialized, materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
SHINGLE_BATCH_SIZE = 2**15


def _shingles(text: bytes, shingle_words: int) -> Iterator[bytes]:
    words = text.lower().split()
    return map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    hashes = map(xxh64_intdigest, _shingles(text, shingle_words), repeat(HASH_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return np.packbits(2 * bit_counts > n_shingles).view(np.int64).item()


def simhash_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return (doc, fingerprint) per row. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace and only A-Z is lowercased. Text with fewer than ``shingle_words`` words forms
    a single shingle. Null or blank text has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text, shingle_words) for text in texts.to_pylist()],
            pa.int64(),
        )

    fingerprint = map_slices(
        docs.sparkSession, compute_fingerprints, text_or_empty().cast("binary"), "long"
    )
    return docs.select(document_key(), fingerprint.alias("fingerprint"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return (doc, doc_id, fingerprint, component_id, group_size, kept) per document, keyed by ``doc``.

    Groups are the connected components of the graph linking fingerprints within Hamming distance ``max_distance``.
    The smallest id in a group is its ``component_id``, and that document is kept. Null ids sort last, and ties are
    broken by text hash. Duplicate rows count once, and empty input yields an empty result.
    """
    fingerprints = materialize(simhash_fingerprints(docs, shingle_words).distinct())
    edges = find_hamming_edges(fingerprints, max_distance, max_bucket_size)
    labels = materialize(
        component_labels(edges).withColumnRenamed("node", "fingerprint")
    )
    labelled = skewed_join(fingerprints, labels, "fingerprint", "left")
    members = materialize(
        labelled.withColumn("label", coalesce("label", "fingerprint"))
    )
    drop_materialized(fingerprints, edges, labels)

    canonical_doc = min_by("doc", struct(col("doc.doc_id").isNull(), "doc"))
    groups = materialize(
        members.groupBy("label").agg(
            canonical_doc.alias("first"), count("*").alias("group_size")
        )
    )
    component_id = col("first.doc_id").alias("component_id")
    is_canonical = (col("doc") == col("first")).alias("kept")
    joined = skewed_join(members, groups, "label")
    return joined.select(
        "doc", "doc.doc_id", "fingerprint", component_id, "group_size", is_canonical
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate ``docs``, keeping one unchanged row per group found by ``near_duplicate_groups``."""
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    return select_documents_by_key(
        docs, materialize(groups.filter("kept").select("doc"))
    )
