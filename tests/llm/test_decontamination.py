import random
import re

import pytest

from tests.helpers import assert_same_rows, create_df, get_executed_plan, run_sql
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_corpus,
    create_edge_case_corpus,
    generate_prose,
)
from tillworks.llm import queries, sql
from tillworks.llm.decontamination import (
    WORD_PATTERN,
    benchmark_windows,
    drop_contaminated,
    find_contamination,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


def split_words(text):
    return tuple(re.findall(WORD_PATTERN, (text or "").encode().lower().decode()))


def reference_hits(text, items, window_size):
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in ((item_id, split_words(item)) for item_id, item in items):
        width = min(window_size, len(item))
        windows = {
            item[start : start + width] for start in range(len(item) - width + 1)
        } - {()}
        for start in range(len(words)):
            if words[start : start + width] in windows:
                hit_positions.update(range(start, start + width))
                matched_ids.update([] if item_id is None else [str(item_id)])
    return (
        len(words),
        len(hit_positions),
        sorted(matched_ids),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize("max_pattern_bytes", [100_000, 150])
def test_overlapping_windows_match_brute_force_with_one_or_multiple_automata(
    spark, max_pattern_bytes
):
    rng = random.Random(8)

    def generate_text(n_words):
        return "".join(
            rng.choice(["a", "A", "aa", "é", "É", "1"]) + rng.choice(" _\n")
            for _ in range(n_words)
        )

    items = [(n * 5, generate_text(n)) for n in (2, 3, 4, 6, 9, 12)]
    items += [(None, "same WORDS"), (1, None), (2, "?!"), (3, "123")] * 2
    rows = EDGE_CASE_ROWS + [
        (100 + n, generate_text(rng.randrange(90))) for n in range(150)
    ]
    docs = create_corpus(
        spark,
        rows,
        create_edge_case_corpus(spark, "spans", "n_hit", "n_words").columns[2:],
    )
    windows = benchmark_windows(
        create_df(spark, items, BENCHMARK_SCHEMA), window_words=4
    )
    result_df = find_contamination(docs, windows, max_pattern_bytes=max_pattern_bytes)
    expected = [(doc_id, *reference_hits(text, items, 4)) for doc_id, text in rows]
    assert_same_rows(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated"),
        expected,
    )


def test_question_and_answer_spans_use_original_character_offsets(spark):
    # Synthetic benchmark item.
    benchmark_df = create_df(
        spark,
        [("q1", "Qué color?", "Azul")],
        "item_id string, question string, answer string",
    )
    text = "😀 ¡Mira!  QUé -- color:\n\tazul... y qué color azulado"
    row = find_contamination(
        create_corpus(spark, [(1, text)]),
        benchmark_windows(benchmark_df, ["question", "answer"]),
    ).first()
    assert [text[span.start : span.end] for span in row.spans] == [
        "QUé -- color:\n\tazul"
    ] and row.item_ids == ["q1"]


def test_spans_do_not_cross_document_boundaries_within_batch(spark):
    texts = ["é x y", "X Y é", "", "😀 x", "y x-y x y"]
    windows = benchmark_windows(create_df(spark, [(1, "x y")], BENCHMARK_SCHEMA))
    rows = sorted(
        find_contamination(
            create_corpus(spark, enumerate(texts)).repartition(1).sort("doc_id"),
            windows,
        ).collect()
    )
    matched_texts = [
        [row.text[span.start : span.end] for span in row.spans] for row in rows
    ]
    assert matched_texts == [["x y"], ["X Y"], [], [], ["x-y x y"]]


def test_large_benchmark_is_matched_in_single_pass(spark):
    rng = random.Random(17)
    items = [(item_id, generate_prose(rng, 60)) for item_id in range(3000)]
    docs = create_df(
        spark,
        [(1, f"Zzz {items[2999][1]}"), (2, generate_prose(rng, 60))],
        "doc_id bigint, text string",
    )
    result_df = find_contamination(
        docs, benchmark_windows(create_df(spark, items, BENCHMARK_SCHEMA))
    )
    assert "Exchange" not in get_executed_plan(result_df)
    assert_same_rows(
        result_df.select("doc_id", "n_hit", "item_ids"), [(1, 60, ["2999"]), (2, 0, [])]
    )


def test_drops_rows_at_five_percent_threshold_and_preserves_others(spark):
    rows = [(1, "leak" + " x" * 19), (2, "leak" + " x" * 20), (3, None)]
    windows = benchmark_windows(create_df(spark, [(1, "Leak")], BENCHMARK_SCHEMA))
    clean_df = drop_contaminated(
        create_corpus(spark, rows, ["row", "contaminated"]), windows
    )
    assert_same_rows(clean_df, [(*row, "extra", "extra") for row in rows[1:]])


def test_empty_inputs_report_no_contamination(spark):
    empty_windows = benchmark_windows(create_df(spark, [], BENCHMARK_SCHEMA))
    assert drop_contaminated(
        create_edge_case_corpus(spark), empty_windows
    ).count() == len(EDGE_CASE_ROWS)
    assert find_contamination(create_corpus(spark, []), empty_windows).isEmpty()


def test_query_matches_reference_sql_without_shuffle(spark, shop_dir):
    result_df = queries.benchmark_contamination(spark, shop_dir)
    assert (
        "Exchange" not in get_executed_plan(result_df)
        and get_executed_plan(result_df.filter("contaminated")).count("ArrowEvalPython")
        == 1
    )
    assert_same_rows(
        result_df, run_sql(shop_dir, sql.BENCHMARK_CONTAMINATION).fetchall()
    )
