import random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.helpers import create_arrow_table, assert_same_rows, simulate_shuffle_loss
from tests.llm.corpus import EDGE_CASE_ROWS, generate_prose, sha256

SCHEMAS = {
    "documents": "doc_id bigint, text string, score string, doc string, kept int",
    "labels": "doc_id bigint, quality int",
    "benchmark": "item_id bigint, text string",
}


def write_data_dir(data_dir, **tables):
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def test_each_stage_removes_only_expected_rows_even_after_executor_loss(
    spark, tmp_path, library_tokenizer
):
    rng = random.Random(16)
    clean = {n: generate_prose(rng, rng.randint(60, 150)) for n in range(60)}
    benchmark_text = generate_prose(rng, 30)
    low_quality = {
        100 + n: text.upper().replace(" ", "!! ") for n, text in clean.items()
    }
    duplicates = {-1: clean[1], -2: clean[1]}
    near_duplicates = {200: clean[2].replace(" ", "  ", 1)}
    contaminated = {300: f"{generate_prose(rng, 50)} {benchmark_text}"}
    texts = clean | low_quality | duplicates | near_duplicates | contaminated
    labels = [(doc_id, int(doc_id in clean)) for doc_id in clean | low_quality]
    data_dir = write_data_dir(
        tmp_path,
        documents=texts.items(),
        labels=labels,
        benchmark=[(1, benchmark_text)],
    )

    docs = source_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    *filters, (_, tokenize) = corpus_pipeline.STAGES
    for (name, stage), removed in zip(
        filters, [low_quality, duplicates, near_duplicates, contaminated], strict=True
    ):
        filtered_df = stage(spark, docs, data_dir)
        rows_before_loss = filtered_df.collect()
        simulate_shuffle_loss(spark)
        assert_same_rows(filtered_df, rows_before_loss)
        filtered_df.write.parquet(f"{data_dir}/{name}")
        docs, texts = spark.read.parquet(f"{data_dir}/{name}"), {
            doc_id: texts[doc_id] for doc_id in texts.keys() - removed
        }
        assert docs.schema == source_df.schema
        assert_same_rows(docs.select("doc_id", "text"), texts.items())
    expected = [
        (doc_id, library_tokenizer.encode(text).ids, sha256(text))
        for doc_id, text in clean.items()
    ]
    assert_same_rows(
        tokenize(spark, docs, data_dir).select("doc_id", "token_ids", "decoded_sha256"),
        expected,
    )


def test_processes_edge_case_rows_without_labels_or_benchmark(spark, tmp_path):
    tokenized_df = corpus_pipeline.run(
        spark, write_data_dir(tmp_path, documents=EDGE_CASE_ROWS)
    )
    assert_same_rows(
        tokenized_df.select("doc_id"), zip([2, 5, 6, 6, None, -7, 2**62, 9])
    )


def test_empty_input_returns_no_tokens(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_data_dir(tmp_path)).isEmpty()


def test_failed_job_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    stage_calls = []

    def make_filter_stage(condition):
        def stage(_spark, docs, _data_dir):
            stage_calls.append(condition)
            return docs.filter(condition)

        return stage

    data_dir = write_data_dir(tmp_path, documents=[(n, "text") for n in range(6)])
    out_dir = tmp_path / "out [1]"
    first_filter = "doc_id > 1"
    failing_filter = "assert_true(doc_id < 5, 'stopped') IS NULL"
    fixed_filter = "doc_id < 4"
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [
            ("first", make_filter_stage(first_filter)),
            ("second", make_filter_stage(failing_filter)),
        ],
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.resume(spark, data_dir, str(out_dir))

    corpus_pipeline.STAGES[1] = "second", make_filter_stage(fixed_filter)
    paths = corpus_pipeline.resume(spark, data_dir, str(out_dir))
    assert corpus_pipeline.resume(
        spark, data_dir, str(out_dir)
    ) == paths and stage_calls == [first_filter, failing_filter, fixed_filter]
    assert sorted(pq.read_table(paths["second"])["doc_id"].to_pylist()) == [2, 3]
