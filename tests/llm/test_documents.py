from tests.helpers import assert_same_rows, get_executed_plan, settings
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, create_corpus
from tillworks.llm.documents import document_key, select_documents_by_key
from tillworks.scratch import materialize


def test_deduplicates_rows_before_shuffling_text(spark):
    expected = [(None, "flood"), (1, None), (2, "rare")]
    docs = materialize(
        create_corpus(
            spark,
            expected + expected[:2] * 500 + [(2, "unwanted")],
            CONFLICTING_COLUMN_NAMES,
        )
    )
    keys_df = materialize(create_corpus(spark, expected).select(document_key()))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = select_documents_by_key(docs, keys_df)
        _, pre_shuffle_plan, _ = get_executed_plan(result_df).split("Exchange")
        assert "partial_first" in pre_shuffle_plan and result_df.columns == docs.columns
        assert_same_rows(result_df.select("doc_id", "text"), expected)
