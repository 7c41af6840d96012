import random
import zlib

import numpy as np

from tests.helpers import (
    assert_same_rows,
    create_df,
    get_executed_plan,
    read_table_rows,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_corpus,
    create_edge_case_corpus,
    generate_prose,
)
from tillworks.llm import queries
from tillworks.llm.additive_model import fit_additive_model
from tillworks.llm.quality import drop_low_quality, fit_quality_model, score_quality

LABELS_SCHEMA = "doc_id bigint, quality int"


def accuracy(model, features, labels):
    return np.mean((model.predict(features) >= 0.5) == labels)


def test_main_effect_table_learns_non_monotonic_relationship():
    features = np.random.default_rng(0).uniform(-1, 1, (4000, 3))
    labels = np.abs(features[:, 1]) < 0.4
    model = fit_additive_model(features[:3000], labels[:3000], n_pairs=0)
    assert accuracy(model, features[3000:], labels[3000:]) > 0.98
    assert np.ptp(model.tables[1,]) > 5 * np.ptp(model.tables[0,])


def test_feature_interaction_requires_pairwise_table():
    features = np.random.default_rng(1).uniform(-1, 1, (4000, 5))
    labels = features[:, 1] * features[:, 3] > 0
    main_effects_model, pairwise_model = (
        fit_additive_model(features[:3000], labels[:3000], n_pairs=n) for n in (0, 1)
    )
    assert (1, 3) in pairwise_model.tables
    assert accuracy(main_effects_model, features[3000:], labels[3000:]) < 0.6
    assert accuracy(pairwise_model, features[3000:], labels[3000:]) > 0.9


def test_training_and_scoring_handle_edge_case_rows(spark):
    rng = random.Random(6)
    clean_rows = [
        (100 + n, generate_prose(rng, rng.randint(20, 200))) for n in range(60)
    ]
    noisy_rows = [
        (200 + n, text.replace(" ", "$$$ ")) for n, (_, text) in enumerate(clean_rows)
    ]
    edge_case_labels = [
        (1, 0),
        (2, None),
        (None, 1),
        (5, 1),
        (5, 1),
        (6, 0),
        (6, 1),
        (8, 7),
        (999, 1),
    ]
    labels_df = create_df(
        spark,
        [(doc_id, int(doc_id < 200)) for doc_id, _ in clean_rows + noisy_rows]
        + edge_case_labels,
        LABELS_SCHEMA,
    )
    model = fit_quality_model(
        create_corpus(
            spark, clean_rows + noisy_rows + EDGE_CASE_ROWS, ["label", "features"]
        ),
        labels_df,
        max_rows=100,
    )

    scored_rows = score_quality(
        create_edge_case_corpus(spark, "score", "predicted"), model
    ).collect()
    assert (
        len(scored_rows) == len(EDGE_CASE_ROWS)
        and len({row.score for row in scored_rows if not row.text}) == 1
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )
    clean_text = generate_prose(rng, 100)
    noisy_text = generate_prose(rng, 100) + generate_prose(rng, 5000).replace(
        " ", "$$$ "
    )
    filtered_df = drop_low_quality(
        create_corpus(spark, [(1, clean_text), (2, noisy_text)], ["score"]), model
    )
    assert_same_rows(filtered_df, [(1, clean_text, "extra")])


def test_score_defaults_to_one_half_without_labels(spark):
    model = fit_quality_model(
        create_corpus(spark, []), create_df(spark, [], LABELS_SCHEMA)
    )
    assert score_quality(create_corpus(spark, [(1, "a")]), model).first()[2:] == (
        0.5,
        1,
    )
    assert score_quality(create_corpus(spark, []), model).isEmpty()


def test_held_out_accuracy_without_a_shuffle(spark, shop_dir):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(shop_dir, "labels")
    }
    scored_df = queries.quality_scores(spark, shop_dir)
    rows = scored_df.collect()
    assert "Exchange" not in get_executed_plan(scored_df)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert (
        np.mean(
            [
                row.predicted == true_labels[row.doc_id]
                for row in rows
                if row.held_out and row.doc_id in true_labels
            ]
        )
        > 0.97
    )
