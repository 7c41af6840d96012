import random
from collections import defaultdict

from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from tests.helpers import assert_same_rows, run_sql, settings
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    create_corpus,
    create_edge_case_corpus,
)
from tillworks.llm import exact_dedup, queries, sql
from tillworks.llm.exact_dedup import exact_duplicate_groups, drop_exact_duplicates


def group_ids_by_text(rows):
    groups = defaultdict(set)
    for doc_id, text in rows:
        groups[text or ""].add(doc_id)
    return {
        text: sorted(ids, key=lambda doc_id: (doc_id is not None, doc_id))
        for text, ids in groups.items()
    }


def test_distinguishes_texts_that_share_most_blocks(spark):
    rng = random.Random(1)
    texts = [
        "".join(
            rng.choices(["ab", "a", "é", "\x00"], [20, 1, 1, 1], k=rng.randrange(9))
        )
        for _ in range(900)
    ]
    rows = [
        *enumerate(texts, 100),
        *EDGE_CASE_ROWS[:3],
        (None, "ab"),
        (7, "ab"),
        (7, "ab"),
        (7, "abab"),
    ]
    groups = group_ids_by_text(rows).values()
    expected = [
        (doc_id, ids[-1], len(ids), doc_id == ids[-1])
        for ids in groups
        for doc_id in ids
    ]
    assert_same_rows(
        exact_duplicate_groups(create_corpus(spark, rows), block_bytes=2).drop("doc"),
        expected,
    )


def test_keeps_one_unchanged_row_per_edge_case_text(spark):
    docs = create_edge_case_corpus(spark, "kept")
    deduped_df = drop_exact_duplicates(docs, block_bytes=200_000)
    assert deduped_df.columns == docs.columns
    extra_values = ["extra"] * (len(CONFLICTING_COLUMN_NAMES) + 1)
    assert_same_rows(
        deduped_df,
        [
            (ids[-1], text, *extra_values)
            for text, ids in group_ids_by_text(EDGE_CASE_ROWS).items()
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(create_corpus(spark, [])).isEmpty()


def test_content_id_assignment_avoids_skew_on_heavily_duplicated_blocks(spark):
    docs = spark.range(9000).selectExpr(
        "id AS doc_id", "string(if(id % 3 = 0, 0, id)) AS text"
    )
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"},
    ):
        content_ids_df = exact_dedup._assign_content_ids(
            exact_dedup._blocks(docs, 64), 9000
        )
        partition_stats = (
            content_ids_df.groupBy(spark_partition_id())
            .agg(count("*"), F.max("name"))
            .collect()
        )
    assert max(n_rows for _, n_rows, _ in partition_stats) < 9000 / 8


def test_query_matches_reference_sql(spark, shop_dir):
    assert_same_rows(
        queries.exact_duplicates(spark, shop_dir),
        run_sql(shop_dir, sql.EXACT_DUPLICATES).fetchall(),
    )
