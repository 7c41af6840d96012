"""Remove boilerplate lines shared by many documents, such as menus and licence notices, in pure Spark SQL.

Texts are split on LF. A line's key is the line with ASCII whitespace trimmed and A-Z lowercased. A key that meets
the minimum length and document frequency is kept only in the document with the largest ID, which retains every
occurrence. Keys are compared by their SHA-256 hash, truncated to 128 bits.

A null or empty text counts as one empty line. Duplicate rows count as one document, null IDs sort lowest, all
documents tied for the largest ID keep the line, and empty input produces an empty result.
"""

import string

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    length,
    lit,
    pmod,
    posexplode,
    sequence,
    sha2,
    size,
    split,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from tillworks.functions.columns import evaluate_once
from tillworks.llm.documents import (
    document_key,
    text_or_empty,
    join_document_attributes,
)
from tillworks.llm.line_index import MIN_DOCS, LineIndex
from tillworks.operators.joins import skewed_join
from tillworks.scratch import drop_materialized, materialize, new_scratch_path

MIN_KEY_CHARS = 20
N_BATCHES = 4
HASH_BYTES = 16
WHITE_SPACE = " \t\n\x0b\x0c\r"


def hash_lines(docs: DataFrame, min_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """Return (doc, line_no, line_hash) for lines whose key has at least ``min_chars`` code points, numbered from 0."""
    texts = docs.select(document_key(), text_or_empty().alias("text"))
    lines = texts.select(
        "doc", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    stripped = lines.withColumn("line", btrim("line", lit(WHITE_SPACE))).filter(
        length("line") >= min_chars
    )
    key = translate("line", string.ascii_uppercase, string.ascii_lowercase)
    return stripped.select(
        "doc",
        "line_no",
        unhex(sha2(key, 256).substr(1, 2 * HASH_BYTES)).alias("line_hash"),
    )


def dedup_lines(
    docs: DataFrame,
    min_chars: int = MIN_KEY_CHARS,
    min_docs: int = MIN_DOCS,
    n_batches: int = N_BATCHES,
) -> DataFrame:
    """Remove repeated lines from ``text``, and add ``n_lines`` (the original count) and ``n_dropped``.

    All documents are added to a new index, in ``n_batches`` batches, before any lines are removed. Using more
    batches makes each shuffle smaller without changing the result.
    """
    lines = materialize(hash_lines(docs, min_chars))
    index = LineIndex(
        docs.sparkSession, new_scratch_path(docs.sparkSession, "lines"), min_docs
    )
    for batch_id in range(n_batches):
        index.add(
            batch_id, lines.filter(pmod(xxhash64("doc"), lit(n_batches)) == batch_id)
        )
    return _remove_repeated_lines(docs, lines, index.repeated())


def dedup_new_lines(
    docs: DataFrame, index: LineIndex, batch_id: int, min_chars: int = MIN_KEY_CHARS
) -> DataFrame:
    """Add new documents to a persistent index and deduplicate their lines against all documents seen so far.

    Applies the same rules as ``dedup_lines``, but earlier batches are not reprocessed. Safe to use in
    ``foreachBatch``, since a replayed batch is not counted twice.
    """
    lines = materialize(hash_lines(docs, min_chars))
    index.add(batch_id, lines)
    return _remove_repeated_lines(docs, lines, index.repeated(among=lines))


def _remove_repeated_lines(
    docs: DataFrame, lines: DataFrame, repeated: DataFrame
) -> DataFrame:
    """Rebuild each text using the line numbers to drop, which avoids shuffling lines by their content."""
    repeated = materialize(repeated)
    lines_to_drop = skewed_join(lines, repeated, "line_hash").filter(
        ~col("doc.doc_id").eqNullSafe(col("owner"))
    )
    drops_by_doc = materialize(
        lines_to_drop.groupBy("doc").agg(collect_set("line_no").alias("n_dropped"))
    )
    drop_materialized(lines, repeated)

    # n_lines and n_dropped hold arrays until the last step replaces them with their sizes.
    joined = join_document_attributes(docs, drops_by_doc).withColumn(
        "n_lines", evaluate_once(split(text_or_empty(), "\n"))
    )
    all_lines = col("n_lines")
    drop_indices = coalesce("n_dropped", array())
    retained_lines = transform(
        array_except(sequence(lit(0), size(all_lines) - 1), drop_indices),
        lambda i: all_lines[i],
    )
    n_lines = size(all_lines).cast("long")
    n_dropped = size(drop_indices).cast("long")
    text = when(n_dropped > 0, array_join(retained_lines, "\n")).otherwise(
        text_or_empty()
    )
    return joined.withColumns(
        {"text": text, "n_lines": n_lines, "n_dropped": n_dropped}
    )
