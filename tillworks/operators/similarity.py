"""Fuzzy join on strings with an edit distance of at most one."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_remove,
    arrays_overlap,
    bit_xor,
    explode,
    lit,
    overlay,
    posexplode,
    split,
    struct,
    when,
    xxhash64,
)

from tillworks.operators.joins import skewed_join
from tillworks.sizes import estimate_num_tasks


def join_within_one_edit(
    left: DataFrame, right: DataFrame, left_col: str, right_col: str
) -> DataFrame:
    """Join rows whose strings differ by at most one inserted, deleted or substituted code point.

    The result has the columns of both sides and ``distance``. A right string's join keys are the string itself
    and each variant with one character masked. A left string probes the keys reachable in one edit, three times
    as many, so ``left`` should be the smaller side. Strings share a key only if they match, so common prefixes
    or suffixes never produce large candidate blocks. Keys are hashes and may collide, so each pair is verified.
    """
    full_hash = F.col("whole")
    deletion_hash = F.col("shortened")
    pos = F.col("place")
    replace_key = xxhash64(deletion_hash, pos)
    insert_key = xxhash64(full_hash, pos)
    delete_key = deletion_hash

    left_key = explode(array(replace_key, insert_key, delete_key))
    left_keys = (
        _deletion_hashes(left, left_col)
        .select("text_id", "place", left_key)
        .toDF("_left", "in_left", "key")
    )
    right_key = when(deletion_hash == full_hash, full_hash).otherwise(replace_key)
    right_keys = (
        _deletion_hashes(right, right_col)
        .select("text_id", "place", right_key)
        .toDF("_right", "in_right", "key")
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it would broadcast far too much.
    shared_keys = left_keys.hint("merge").join(right_keys, "key")
    matches = shared_keys.groupBy("_left", "_right").agg(
        F.min(struct("in_left", "in_right")).alias("_edit")
    )

    with_left = skewed_join(
        left.withColumn("_left", xxhash64(left_col)), matches, "_left"
    )
    pairs = skewed_join(
        right.withColumn("_right", xxhash64(right_col)), with_left, "_right"
    )
    left_variants, right_variants = (
        array(text_col, overlay(text_col, lit(""), F.col("_edit")[pos_field] + 1, 1))
        for text_col, pos_field in ((left_col, "in_left"), (right_col, "in_right"))
    )
    distance = (F.col(left_col) != F.col(right_col)).cast("long").alias("distance")
    return pairs.filter(arrays_overlap(left_variants, right_variants)).select(
        *left.columns, *right.columns, distance
    )


def _deletion_hashes(df: DataFrame, col: str) -> DataFrame:
    """Hash each distinct string with and without the character at each position, including one past the end.

    A string's hash is the XOR of one term per position and character (Zobrist, 1970). Deleting a character shifts
    the later ones left by one, so two running XORs give all these hashes in time linear in the string's length.
    """
    texts = df.filter(F.col(col).isNotNull()).select(
        xxhash64(col).alias("text_id"), F.col(col).alias("text")
    )
    characters = array_append(array_remove(split("text", ""), ""), "")
    repartitioned = texts.distinct().repartition(estimate_num_tasks(df), "text_id")
    exploded = repartitioned.select(
        "text_id", posexplode(characters).alias("place", "character")
    )

    terms = (xxhash64(F.col("place") - shift, "character") for shift in (0, 1))
    char_hash, shifted_hash = (
        when(F.col("character") != "", term).otherwise(0) for term in terms
    )
    window = Window.partitionBy("text_id").orderBy("place")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prefix = bit_xor(char_hash).over(running_window).bitwiseXOR(char_hash)
    suffix = (
        bit_xor(shifted_hash)
        .over(full_window)
        .bitwiseXOR(bit_xor(shifted_hash).over(running_window))
    )
    full_hash = bit_xor(char_hash).over(full_window)
    return exploded.select(
        "text_id",
        "place",
        full_hash.alias("whole"),
        prefix.bitwiseXOR(suffix).alias("shortened"),
    )
