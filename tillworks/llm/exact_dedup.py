"""Exact deduplication by deterministic block naming (Karp, Miller and Rosenberg, 1972), in pure Spark SQL.

Texts are split into fixed-size byte blocks, which are sorted so that equal blocks get the same integer ID.
Adjacent IDs are then paired and assigned new IDs in the same way, level by level, until a single ID represents
the whole text. IDs come from comparing contents, so two texts share one only if they are identical. The corpus
bytes are shuffled once; each subsequent level shuffles at most half as many IDs as the previous one.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    dense_rank,
    desc,
    explode,
    from_json,
    greatest,
    length,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    substring,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tillworks.llm.documents import (
    document_key,
    deterministic_uniform,
    select_documents_by_key,
    text_or_empty,
)
from tillworks.operators.joins import skewed_join
from tillworks.scratch import drop_materialized, materialize
from tillworks.sizes import estimate_num_tasks

BLOCK_BYTES = 1024
SORT_BUCKETS = 2**24
RANK_BITS = 32
MAX_HOT_CONTENTS = 1024
SAMPLES_PER_TASK = 20
HOT_SAMPLE_THRESHOLD = 5


def text_identities(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return (doc, identity) per document. Identities match if and only if texts do; null is treated as empty."""
    if block_bytes < 1:
        raise ValueError("A block needs at least one byte")
    blocks = _blocks(docs, block_bytes)
    n_pending = docs.count()
    level_dfs = []
    identity_dfs = []
    while n_pending or not level_dfs:
        block_ids = materialize(_assign_content_ids(blocks, n_pending))
        identity = struct(lit(len(level_dfs)).alias("level"), "name")
        level_dfs.append(block_ids)
        identity_dfs.append(
            block_ids.filter(col("last_place") == 0).select(
                "doc", identity.alias("identity")
            )
        )
        pending = block_ids.filter(col("last_place") > 0)
        blocks = _pair_adjacent_ids(pending)
        n_pending = pending.count() // 2
    identities = materialize(reduce(DataFrame.union, identity_dfs).distinct())
    drop_materialized(*level_dfs)
    return identities


def _blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Split texts into (doc, place, last_place, content) rows. An empty text yields one empty block."""
    texts = docs.select(document_key(), text_or_empty().cast("binary").alias("bytes"))
    last_index = (greatest(length("bytes") - 1, lit(0)) / block_bytes).cast("int")
    exploded = texts.withColumn("last_place", last_index).withColumn(
        "place", explode(sequence(lit(0), last_index))
    )
    content = substring("bytes", col("place") * block_bytes + 1, lit(block_bytes))
    return exploded.select("doc", "place", "last_place", content.alias("content"))


def _pair_adjacent_ids(block_ids: DataFrame) -> DataFrame:
    """Pair adjacent IDs to form the next level's blocks. A trailing unpaired ID is paired with null."""
    parent_positions = [
        shiftright(col_name, 1).alias(col_name) for col_name in ("place", "last_place")
    ]
    children = block_ids.select(
        "doc", *parent_positions, (col("place") % 2).alias("side"), "name"
    )
    left, right = (F.max(when(col("side") == side, col("name"))) for side in (0, 1))
    return children.groupBy("doc", "place", "last_place").agg(
        array(left, right).alias("content")
    )


def _assign_content_ids(blocks: DataFrame, n_blocks: int) -> DataFrame:
    """Replace each block's content with an ID built from its sort bucket and its rank within that bucket.

    The hash only selects the bucket. To avoid skew, contents frequent enough to overload a task are ranked up front
    and get negative IDs; their rows are shuffled with null content and salted across all buckets.
    """
    with_hot_ids = blocks.withColumn("hot_name", _hot_content_id(blocks, n_blocks))
    is_cold = col("hot_name").isNull()
    bucket_hash = when(is_cold, xxhash64("content")).otherwise(xxhash64("doc", "place"))
    bucketed = with_hot_ids.withColumns(
        {
            "bucket": pmod(bucket_hash, SORT_BUCKETS),
            "content": when(is_cold, col("content")),
        }
    )
    rank = dense_rank().over(Window.partitionBy("bucket").orderBy("content"))
    content_id = coalesce("hot_name", shiftleft("bucket", RANK_BITS) + rank)
    return bucketed.select("doc", "place", "last_place", content_id.alias("name"))


def _hot_content_id(blocks: DataFrame, n_blocks: int) -> Column:
    """Return an ID column for up to ``MAX_HOT_CONTENTS`` contents that are frequent in a sample, null otherwise."""
    sample = blocks.filter(
        deterministic_uniform("doc", "place")
        < SAMPLES_PER_TASK * estimate_num_tasks(blocks) / max(1, n_blocks)
    )
    frequent = (
        sample.groupBy("content").count().filter(col("count") >= HOT_SAMPLE_THRESHOLD)
    )
    most_frequent = frequent.orderBy(desc("count"), "content").limit(MAX_HOT_CONTENTS)
    sorted_json = to_json(sort_array(collect_list("content")))
    contents, hashes = most_frequent.agg(
        sorted_json, collect_list(xxhash64("content"))
    ).first()
    rank = array_position(
        from_json(lit(contents), ArrayType(blocks.schema["content"].dataType)),
        col("content"),
    )
    # The hash check is only a prefilter that lets most rows skip the array search.
    return when(xxhash64("content").isin(hashes) & (rank > 0), -rank)


def exact_duplicate_groups(
    docs: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return one row per document with its key ``doc``, ``doc_id``, ``keep_id``, ``group_size`` and ``kept``.

    Among documents with identical text, the one with the largest ID is kept; null IDs sort lowest. Null and empty
    texts form one group, duplicate rows count once, and empty input produces an empty result.
    """
    members = text_identities(docs, block_bytes)
    groups = members.groupBy("identity").agg(
        F.max("doc.doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    is_kept = col("doc.doc_id").eqNullSafe(col("keep_id"))
    joined = skewed_join(members, materialize(groups), "identity")
    return joined.select(
        "doc", "doc.doc_id", "keep_id", "group_size", is_kept.alias("kept")
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return one unmodified row per distinct text, as selected by ``exact_duplicate_groups``."""
    return select_documents_by_key(
        docs,
        materialize(
            exact_duplicate_groups(docs, block_bytes).filter("kept").select("doc")
        ),
    )
