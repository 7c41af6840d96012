import random
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.helpers import (
    Stopped,
    assert_same_rows,
    assert_scalable,
    get_executed_plan,
    run_sql,
    settings,
)
from tests.llm.corpus import EDGE_CASE_ROWS, create_corpus, create_edge_case_corpus
from tillworks.llm import line_index, queries, sql
from tillworks.llm.line_dedup import dedup_lines, dedup_new_lines, hash_lines
from tillworks.llm.line_index import LineIndex

RESULT_COLUMNS = ["doc_id", "text", "n_lines", "n_dropped"]
BOILERPLATE_LINE = "Home | Products | About us"


def reference_dedup(rows):
    def normalize(line):
        return line.encode().strip().lower().decode()

    docs_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            docs_by_line[normalize(line)].add((doc_id is not None, doc_id, text))
    for doc_id, text in rows:
        lines = [
            (line, docs_by_line[normalize(line)]) for line in (text or "").split("\n")
        ]
        kept_lines = [
            line
            for line, docs in lines
            if len(normalize(line)) < 20 or len(docs) < 3 or max(docs)[1] == doc_id
        ]
        yield doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)


def generate_rows(n_docs):
    rng = random.Random(7)
    lines = [f"A shared line, number {n}" for n in range(n_docs)] + [
        "é" * 19,
        "é" * 20,
        "É" * 20,
        "",
    ] * 3
    variants = [
        str,
        str.lower,
        " \t{}\r".format,
        "\x0b{}\x0c".format,
        "\u00a0{}".format,
    ]
    texts = [
        "\n".join(rng.choice(variants)(line) for line in rng.choices(lines, k=5) * 2)
        for _ in range(n_docs)
    ]
    return list(zip(rng.sample(range(100, 1000), n_docs), texts))


def test_dedup_matches_reference_on_edge_case_and_random_rows(spark):
    rows = EDGE_CASE_ROWS + generate_rows(100)
    docs = create_corpus(
        spark, rows, create_edge_case_corpus(spark, "n_lines", "n_dropped").columns[2:]
    )
    deduped_df = dedup_lines(docs)
    assert sorted(deduped_df.columns) == sorted(docs.columns)
    assert_scalable(get_executed_plan(deduped_df))
    assert_same_rows(deduped_df.select(RESULT_COLUMNS), reference_dedup(rows))


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert dedup_lines(create_corpus(spark, []), n_batches=2).isEmpty()
    assert LineIndex(spark, str(tmp_path)).repeated().isEmpty()


def test_index_handles_crash_and_batch_replay_and_compacts_by_level(
    spark, tmp_path, monkeypatch
):
    def simulate_crash(_):
        raise Stopped

    monkeypatch.setattr(line_index, "RUNS_PER_LEVEL", 2)
    rows = generate_rows(50)
    index_dir = str(tmp_path / "it's here")
    batches = [
        create_corpus(spark, rows[start : start + 10]) for start in range(0, 50, 10)
    ]
    index = LineIndex(spark, index_dir, n_buckets=2)
    index.add(0, hash_lines(batches[0]))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(LineIndex, "_compact", simulate_crash)
        index.add(1, hash_lines(batches[1]))

    reopened_index = LineIndex(spark, index_dir)
    for batch_no in range(4):
        reopened_index.add(batch_no, hash_lines(batches[batch_no]))
    assert_same_rows(
        dedup_new_lines(batches[4], reopened_index, 4).select(RESULT_COLUMNS),
        list(reference_dedup(rows))[40:],
    )
    assert [run[:3] for run in reopened_index.runs()] == [(2, 0, 3), (0, 4, 4)]
    with pytest.raises(ValueError, match="min_docs"):
        LineIndex(spark, index_dir, min_docs=2)


def test_known_boilerplate_is_not_stored_again_and_runs_are_not_shuffled(
    spark, tmp_path
):
    index = LineIndex(spark, str(tmp_path), n_buckets=3)
    index.add(
        0,
        hash_lines(
            create_corpus(spark, [(doc_id, BOILERPLATE_LINE) for doc_id in (7, 8, 9)])
        ),
    )
    next_batch_df = hash_lines(
        create_corpus(spark, [(1, f"{BOILERPLATE_LINE}\nA line that nobody else has")])
    )
    index.add(1, next_batch_df)
    assert [spark.read.parquet(run.path).count() for run in index.runs()] == [1, 1]
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            get_executed_plan(index._probed(index.runs(), next_batch_df)).count(
                "Bucketed: true"
            )
            == 2
        )


def test_runs_are_stored_sorted_and_merged_without_extra_shuffle_or_sort(
    spark, tmp_path, monkeypatch
):
    plans, original_write = [], LineIndex._write

    def capture_plan_and_write(index, df, *args):
        plans.append(get_executed_plan(df))
        original_write(index, df, *args)

    monkeypatch.setattr(LineIndex, "_write", capture_plan_and_write)
    index = LineIndex(spark, str(tmp_path), n_buckets=2)
    rows = generate_rows(60)
    for batch_no in range(4):
        index.add(batch_no, hash_lines(create_corpus(spark, rows[batch_no::4])))
    assert "SortMergeJoin" in plans[-1] and not any(
        "Sort [known_hash" in plan for plan in plans
    )
    assert not any("hashpartitioning(known_hash" in plan for plan in plans)
    for run in index.runs():
        files = (tmp_path / Path(run.path).name).glob("part-*")
        buckets = [pq.read_table(file)["line_hash"].to_pylist() for file in files]
        assert len(buckets) == 2 and buckets == list(map(sorted, buckets))


def test_query_matches_reference_sql(spark, shop_dir):
    assert_same_rows(
        queries.repeated_lines(spark, shop_dir),
        run_sql(shop_dir, sql.REPEATED_LINES).fetchall(),
    )
