"""Check the error bounds of approximate aggregations and evaluate models on holdout data."""

import base64
import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests import plain
from tests.helpers import (
    assert_same_rows,
    create_df,
    run_sql,
    settings,
    read_table_rows,
)
from tillworks.operators.sketches import frequent_items
from tillworks.plans.learning import forecasts, recommendations
from tillworks.plans.learning import queries as learning
from tillworks.plans.logs import queries as logs
from tillworks.plans.logs.templates import mine_templates
from tillworks.plans.runs import queries as runs
from tillworks.plans.runs.outcomes import launch_outcomes
from tillworks.plans.runs.sql import LAUNCH_OUTCOMES
from tillworks.plans.sales import queries as sales
from tillworks.plans.sales.sql import SALES_AT_THRESHOLD
from tillworks.sources.tables import SCHEMAS, read_tables

HOLDOUT_PERIOD = timedelta(days=28)
AMOUNTS_SQL = "SELECT producto, monto FROM ventas WHERE isfinite(monto)"
DURATIONS_SQL = (
    f"SELECT job_id, duration_s FROM ({LAUNCH_OUTCOMES}) WHERE outcome = 'SUCCESS'"
)


@pytest.mark.parametrize("query", [sales.approx_buyers_per_product])
def test_approx_distinct_buyers_are_within_tolerance(data_dir, result):
    exact_sql = f"""
        SELECT producto, count(*), count(DISTINCT cliente_id) FROM ({SALES_AT_THRESHOLD})
        WHERE cliente_id IS NOT NULL GROUP BY 1"""
    expected = {
        (product, n_sales): n_buyers
        for product, n_sales, n_buyers in run_sql(data_dir, exact_sql).fetchall()
    }
    assert {row[:2]: row.approx_buyers for row in result.rows} == pytest.approx(
        expected, rel=0.05, abs=2
    )


@pytest.mark.parametrize(
    ("query", "percents", "values"),
    [
        (sales.approx_amount_quantiles, [25, 50, 75, 90, 99], AMOUNTS_SQL),
        (runs.approx_run_duration_quantiles, [50, 95, 99], DURATIONS_SQL),
    ],
    ids=["amounts", "durations"],
)
def test_approx_quantiles_are_within_rank_error_bounds(
    data_dir, result, percents, values
):
    groups = dict(
        run_sql(
            data_dir, f"SELECT k, list(v ORDER BY v) FROM ({values}) t(k, v) GROUP BY k"
        ).fetchall()
    )
    expected_sizes = [
        (key, pct, len(group)) for key, group in groups.items() for pct in percents
    ]
    assert_same_rows([row[:3] for row in result.rows], expected_sizes)
    for key, pct, n, estimate in result.rows:
        low_rank = bisect_left(groups[key], estimate)
        high_rank = bisect_right(groups[key], estimate)
        assert (
            low_rank < high_rank
            and low_rank <= n * (pct + 1) / 100 + 1
            and high_rank >= n * (pct - 1) / 100 - 1
        )


@pytest.mark.parametrize("query", [sales.approx_frequent_purchases])
def test_approx_frequent_purchases_are_within_error_bounds(data_dir, result):
    pairs_sql = "SELECT cliente_id, producto FROM ventas WHERE cliente_id IS NOT NULL AND producto IS NOT NULL"
    counts = Counter(run_sql(data_dir, pairs_sql).fetchall())
    n = counts.total()
    actual = {row[:2]: row for row in result.rows}
    assert {
        pair for pair, count in counts.items() if count >= 0.0005 * n
    } <= actual.keys()
    for pair, row in actual.items():
        assert (
            row.n_total == n
            and counts[pair] >= 0.00025 * n
            and abs(row.approx_sales - counts[pair]) <= 0.00025 * n
        )


def test_frequent_items_handles_sketch_overflow(spark):
    item_expr = "cast(if(id % 100 < 20, id % 100, id + 100) AS string) AS item"
    items = spark.range(200_000, numPartitions=70).selectExpr(item_expr)
    actual = {
        row.item: row.estimate for row in frequent_items(items, "item", 0.01).collect()
    }
    assert actual == pytest.approx({str(n): 2000 for n in range(20)}, abs=500)


def test_frequent_items_handles_more_partitions_than_sketches(spark):
    items = create_df(spark, [("a",), ("a",), ("b",)], "item string")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert_same_rows(frequent_items(items, "item", 0.5), [("a", 2, 3)])
        assert frequent_items(items.filter("item = 'c'"), "item", 0.5).isEmpty()


def split_train_holdout(data_dir, target):
    rows = run_sql(
        data_dir,
        f"SELECT run_id, job_id, {target}, launched_ts FROM ({LAUNCH_OUTCOMES})",
    ).fetchall()
    cutoff = max((row[3] for row in rows), default=datetime.max) - HOLDOUT_PERIOD
    train = defaultdict(list)
    for _, job_id, y, launched_ts in rows:
        train[job_id] += [y] if launched_ts < cutoff and y is not None else []
    return train, {
        run_id: (job_id, y)
        for run_id, job_id, y, launched_ts in rows
        if launched_ts >= cutoff
    }


@pytest.mark.parametrize("query", [learning.run_failure_risk])
def test_failure_risk_on_holdout_runs(data_dir, result):
    label_expr = "CASE outcome WHEN 'SUCCESS' THEN 0 WHEN 'FAILED' THEN 1 WHEN 'TIMEOUT' THEN 1 END"
    train, holdout = split_train_holdout(data_dir, label_expr)
    risks = {row.run_id: row.risk for row in result.rows}
    assert risks.keys() == holdout.keys() and all(
        0 <= risk <= 1 for risk in risks.values()
    )
    labeled = [
        (risks[run_id], train[job_id], y)
        for run_id, (job_id, y) in holdout.items()
        if y is not None
    ]
    if len(labeled) >= 100:
        prior = fmean(y for labels in train.values() for y in labels)
        baseline_mse = fmean(
            ((sum(labels) + 2 * prior) / (len(labels) + 2) - y) ** 2
            for _, labels, y in labeled
        )
        assert fmean((risk - y) ** 2 for risk, _, y in labeled) <= 1.05 * baseline_mse


@pytest.mark.parametrize("query", [learning.run_duration_forecast])
def test_duration_forecast_on_holdout_runs(data_dir, result):
    train, holdout = split_train_holdout(data_dir, "ln(1 + duration_s)")
    predictions = {row.run_id: row.predicted_s for row in result.rows}
    assert predictions.keys() == holdout.keys() and all(
        0 <= pred < math.inf for pred in predictions.values()
    )
    labeled = [
        (predictions[run_id], train[job_id], y)
        for run_id, (job_id, y) in holdout.items()
        if y is not None
    ]
    if len(labeled) >= 50:
        global_mean = fmean(y for labels in train.values() for y in labels)
        baseline_mae = fmean(
            abs(fmean(labels or [global_mean]) - y) for _, labels, y in labeled
        )
        assert (
            fmean(abs(math.log1p(pred) - y) for pred, _, y in labeled)
            <= 1.1 * baseline_mae
        )


def test_forecasts_have_no_target_leakage(spark, hostile_dir):
    launches, polls = read_tables(spark, hostile_dir, "run_launches", "run_polls")
    outcomes = launch_outcomes(launches, polls)
    risks = forecasts.predict_failure_risk(launches, outcomes).collect()
    is_holdout = col("run_id").isin([row.run_id for row in risks])
    relabeled = outcomes.withColumn(
        "outcome", when(is_holdout, "FAILED").otherwise(col("outcome"))
    )
    assert_same_rows(forecasts.predict_failure_risk(launches, relabeled), risks)
    assert_same_rows(
        forecasts.predict_failure_risk(launches, outcomes, days=999)
        .select("risk")
        .distinct(),
        [(0.5,)],
    )
    assert_same_rows(
        forecasts.predict_duration(launches, outcomes, days=999)
        .select("predicted_s")
        .distinct(),
        [(None,)],
    )


@pytest.mark.parametrize("query", [learning.customer_segments])
def test_customer_segments_are_compact(data_dir, result):
    rows = result.rows
    features_sql = """
        SELECT cliente_id, count(*), avg(monto), avg((monto >= 50)::INT) FROM ventas
        WHERE cliente_id IS NOT NULL AND isfinite(monto) AND monto > 0 GROUP BY 1"""
    assert_same_rows(
        [row[:4] for row in rows], run_sql(data_dir, features_sql).fetchall()
    )
    segments = np.array([row.segment for row in rows])
    assert set(segments) <= set(range(5))
    if len(rows) >= 100:
        features = np.array(
            [
                (math.log(row.n_sales), math.log(row.mean_monto), row.kept_share)
                for row in rows
            ]
        )
        features = (features - features.mean(0)) / features.std(0)
        centroids = [features[segments == segment].mean(0) for segment in range(5)]
        distances = np.array(
            [((features - centroid) ** 2).sum(1) for centroid in centroids]
        )
        assert (distances.argmin(0) == segments).mean() >= 0.97
        assert (
            distances[segments, np.arange(len(rows))].sum()
            <= 0.45 * (features**2).sum()
        )


@pytest.mark.parametrize("query", [learning.product_recommendations])
def test_recommendations_outperform_popularity_baseline(data_dir, result):
    valid_sales_sql = """
        SELECT cliente_id, producto, fecha FROM ventas
        WHERE cliente_id IS NOT NULL AND producto <> '' AND fecha IS NOT NULL"""
    rows = run_sql(data_dir, valid_sales_sql).fetchall()
    cutoff = max((row[2] for row in rows), default=datetime.max) - HOLDOUT_PERIOD
    train = {row[:2] for row in rows if row[2] < cutoff}
    holdout = {row[:2] for row in rows if row[2] >= cutoff}
    n_buyers = Counter(product for _, product in train)
    best_sellers = sorted(n_buyers, key=lambda product: (-n_buyers[product], product))

    recs_by_customer = defaultdict(dict)
    for customer, rank, product in result.rows:
        recs_by_customer[customer][rank] = product
    customers = {customer for customer, _ in train}
    hits = 0
    baseline_hits = 0
    assert recs_by_customer.keys() <= customers
    for customer in customers:
        candidates = [
            product for product in best_sellers if (customer, product) not in train
        ]
        recs = set(recs_by_customer[customer].values())
        assert recs <= set(candidates) and sorted(recs_by_customer[customer]) == list(
            range(1, len(recs) + 1)
        )
        assert len(recs) == len(candidates[:5])
        hits += sum((customer, product) in holdout for product in recs)
        baseline_hits += sum(
            (customer, product) in holdout for product in candidates[:5]
        )
    assert len(customers) < 1000 or hits >= 1.2 * baseline_hits


def test_recommends_remaining_products_when_most_are_already_purchased(
    spark, monkeypatch
):
    monkeypatch.setattr(recommendations, "RANKS_PER_BLOCK", 4)
    products = [f"p{n:02d}" for n in range(30)]
    purchases = [(1, product) for product in products] + [
        (2, product) for product in products[2:]
    ]
    recs = recommendations.recommend(
        create_df(spark, purchases, "cliente_id bigint, producto string")
    )
    assert_same_rows(recs, [(2, 1, "p00"), (2, 2, "p01")])


@pytest.mark.parametrize("query", [logs.log_template_mining])
def test_templates_cover_all_non_blank_lines(data_dir, result):
    n_lines = sum(
        bool(text.strip(" "))
        for *_, text, _ in plain.log_lines(read_table_rows(data_dir, "log_chunks"))
    )
    assert sum(row.n_lines for row in result.rows) == n_lines


def test_mining_finds_known_templates_and_flags_failure_template(spark):
    # Synthetic logs: routine lines each day, then errors during a failed run on the last day.
    words = ["norte", "sur", "este", "oeste", "web"]
    info_lines = "".join(
        f"t INFO {a}: copiado {a}/{b} en {len(a + b)} ms\n"
        for a in words
        for b in words
    )
    error_lines = "".join(f"t ERROR m: falta la columna {word}\n" for word in words)
    texts = [info_lines + "t INFO m: todo listo\n"] * 29 + [error_lines]
    days = [datetime(2025, 1, 1) + timedelta(days=n) for n in range(30)]
    chunks = [
        ("c", "stderr", n, days[n], base64.b64encode(text.encode()).decode())
        for n, text in enumerate(texts)
    ]
    run_schema = (
        "run_id bigint, cluster_id string, start_ts timestamp_ntz, end_ts timestamp_ntz"
    )
    failed_runs = create_df(spark, [(1, "c", days[29], days[29])], run_schema)
    templates = mine_templates(
        create_df(spark, chunks, SCHEMAS["log_chunks"]), failed_runs
    )
    assert_same_rows(
        templates.select("log_level", "template", "n_lines", "suspicious"),
        [
            ("INFO", "copiado <*>/<*> en # ms", 725, False),
            ("INFO", "todo listo", 29, False),
            ("ERROR", "falta la columna <*>", 5, True),
        ],
    )
