"""Scalability tests: predicate pushdown, skew handling and deterministic results after executor loss."""

import json
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, when

from tests.helpers import (
    assert_same_rows,
    simulate_shuffle_loss,
    create_df,
    get_executed_plan,
    read_csv_parts,
    settings,
)
from tillworks.operators.joins import colocate, inner_join, skewed_join
from tillworks.operators.ordered import OrderedGroups, sort_with_row_number
from tillworks.operators.skew import find_hot_keys
from tillworks.plans.logs.lines import log_lines
from tillworks.plans.runs import queries as runs
from tillworks.plans.sales import queries as sales
from tillworks.plans.sales import report
from tillworks.plans.sales.editions import config_folders, write_report_per_config
from tillworks.scratch import (
    MAX_OPEN_BUCKETS,
    materialize,
    materialize_bucketed,
    scratch_scope,
)
from tillworks.sources.deliveries import csv_records, json_records
from tillworks.sources.tables import FILES_SCHEMA, read_table, read_tables

SHUFFLE_ONLY_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.maxMetadataStringLength": "1000",
}


@pytest.fixture
def plain_shuffles(spark):
    with settings(spark, SHUFFLE_ONLY_CONF):
        yield


def largest_partition_share(df):
    """Return the fraction of rows in the largest partition, forcing evaluation of every column."""
    sizes = (
        df.groupBy(spark_partition_id())
        .agg(count("*").alias("n"), F.max(F.hash(*df.columns)))
        .collect()
    )
    return max(row.n for row in sizes) / sum(row.n for row in sizes)


def create_skewed_df(spark):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id"))
    return spark.range(30_000, numPartitions=16).withColumn("key", key)


def test_threshold_filter_is_pushed_down_to_scan(spark, shop_dir, plain_shuffles):
    plan = get_executed_plan(
        report.build_sales_report(*read_tables(spark, shop_dir, "ventas", "clientes"))
    )
    assert re.search(r"PushedFilters: \[[^]]*GreaterThanOrEqual\(monto,50.0\)", plan)
    assert "Broadcast" not in plan


def test_run_log_counts_read_only_key_and_amount_columns(
    spark, shop_dir, plain_shuffles
):
    plan = get_executed_plan(
        report.count_joined_rows(
            *read_tables(spark, shop_dir, "ventas", "clientes"), [50]
        )
    )
    assert re.findall(r"ReadSchema: struct<(.*)>", plan) == [
        "cliente_id:bigint,monto:double",
        "id:bigint",
    ]


def test_run_outcomes_uses_partial_aggregation_and_one_shuffle(
    spark, shop_dir, plain_shuffles
):
    plan = get_executed_plan(runs.run_outcomes(spark, shop_dir))
    assert plan.count("Exchange hashpartitioning") == 1 and "partial_min" in plan
    assert "Window" not in plan and "cluster_spec" not in plan


def test_rank_limit_is_applied_before_shuffle(spark, shop_dir, plain_shuffles):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial",
        get_executed_plan(sales.top_customers_per_product(spark, shop_dir)),
    )


def test_join_count_preaggregates_both_sides(spark, shop_dir, plain_shuffles):
    plan = get_executed_plan(sales.joined_and_kept_counts(spark, shop_dir))
    assert (
        plan.partition("Join")[2].count("partial_count") == 2
        and plan.count("FileScan") == 2
    )


def test_failure_excerpts_shuffle_polls_and_outputs_once_each(
    spark, shop_dir, plain_shuffles
):
    plan = get_executed_plan(runs.failure_excerpts(spark, shop_dir))
    assert (
        re.findall(r"Exchange hashpartitioning\((\w+)#\w+, (\w+)", plan)
        == [("run_id", "32")] * 2
    )


def test_hot_key_is_detected_in_highly_compressed_input(spark):
    assert (
        len(
            find_hot_keys(
                materialize(spark.range(1_000_000).selectExpr("7 AS key")), ["key"]
            )
        )
        == 1
    )


def test_only_hot_key_is_split_into_slices(spark, tiny_slices, plain_shuffles):
    (n_slices,) = find_hot_keys(create_skewed_df(spark), ["key"]).values()
    assert n_slices == round(4 * 32 / 3)


def test_skewed_join_spreads_duplicate_rows_across_partitions(
    spark, tiny_slices, plain_shuffles
):
    skewed_df = create_skewed_df(spark).drop("id")
    lookup_df = spark.range(-1, 30_000).toDF("key")
    assert largest_partition_share(skewed_df.join(lookup_df, "key")) > 1 / 3
    assert largest_partition_share(skewed_join(skewed_df, lookup_df, "key")) < 1 / 8


def test_inner_join_spreads_right_side_hot_key_across_partitions(
    spark, tiny_slices, plain_shuffles
):
    joined = inner_join(
        spark.range(-1, 30_000).toDF("ref"), create_skewed_df(spark), "ref", "key"
    )
    assert largest_partition_share(joined) < 1 / 8
    assert_same_rows(joined.select("id"), zip(range(30_000)))


def test_row_numbering_spreads_skewed_group_across_partitions(
    spark, tiny_slices, plain_shuffles
):
    df = create_skewed_df(spark)
    numbered = OrderedGroups(df, "key", "id").numbered(df, "n")
    assert largest_partition_share(numbered) < 1 / 8
    assert numbered.filter("n <> if(key = -1, id / 3 + 1, 1)").isEmpty()


def test_ties_in_skewed_group_are_broken_by_unsampled_column(
    spark, tiny_slices, plain_shuffles
):
    df = create_skewed_df(spark).selectExpr(
        "*", "-(id div 100) AS coarse", "-id AS fine"
    )
    numbered = OrderedGroups(df.drop("fine"), "key", "coarse").numbered(
        df, "n", then_by="fine"
    )
    assert numbered.filter("n <> if(key = -1, 10000 - id / 3, 1)").isEmpty()


@pytest.mark.parametrize("block_rows", [7, 1000])
def test_skewed_group_blocks_stay_intact_across_slice_boundaries(
    spark, tiny_slices, plain_shuffles, block_rows
):
    df = create_skewed_df(spark)
    blocks = OrderedGroups(df, "key", "id").blocks(df, "id", block_rows)
    hot_ids = list(range(0, 30_000, 3))
    expected = [
        (-1, start // block_rows, hot_ids[start : start + block_rows])
        for start in range(0, len(hot_ids), block_rows)
    ]
    assert_same_rows(
        blocks, expected + [(key, 0, [key]) for key in range(30_000) if key % 3]
    )
    assert re.search(
        r"ReusedExchange .*hashpartitioning\(key#\w+, _slice", get_executed_plan(blocks)
    )


def test_records_from_one_large_file_are_cast_in_parallel(spark, plain_shuffles):
    ids = range(20_000)
    body_by_parser = {
        csv_records: "id\n" + "\n".join(map(str, ids)),
        json_records: json.dumps([{"id": n} for n in ids]),
    }
    for parser, body in body_by_parser.items():
        records = parser(
            create_df(spark, [("large", body)], FILES_SCHEMA), {"id": "bigint"}
        )
        assert largest_partition_share(records) < 1 / 8
        assert_same_rows(records.select("pos", "id"), zip(ids, ids))


def test_sort_spreads_duplicate_rows_across_partitions(spark, tiny_slices):
    keys = create_skewed_df(spark).drop("id")
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        numbered = sort_with_row_number(keys, "key", "n")
    assert largest_partition_share(numbered) < 1 / 8
    assert [(row.n, row.key) for row in numbered.collect()] == list(
        enumerate(sorted(r.key for r in keys.collect()), 1)
    )


def test_skew_handling_is_deterministic_after_shuffle_loss(
    spark, hostile_dir, tiny_slices
):
    salted_df = report.build_sales_report(
        *read_tables(spark, hostile_dir, "ventas", "clientes")
    )
    sliced_df = log_lines(read_table(spark, hostile_dir, "log_chunks"))
    for result in (salted_df, sliced_df, sort_with_row_number(salted_df, "lote", "n")):
        initial_rows = result.collect()
        simulate_shuffle_loss(spark)
        assert_same_rows(result, initial_rows)


def test_per_config_reports_are_written_without_shuffle(
    spark, plain_shuffles, tmp_path, monkeypatch
):
    sales_df = spark.range(300).selectExpr(
        "nullif(id % 12, 0) AS cliente_id", "double(id) AS monto"
    )
    customers_df = spark.range(20).selectExpr(
        "nullif(id % 10, 0) AS id", "concat('n', id) AS nombre"
    )
    thresholds = {"low.yaml": 20, "high.yaml": 250, "again.yaml": 250, "none.yaml": 900}
    configs = create_df(
        spark,
        [(name, f"umbral_monto: {amount}") for name, amount in thresholds.items()],
        FILES_SCHEMA,
    )
    plans = []
    original_write = type(sales_df).write.fget

    def capture_write_plan(df):
        plans.append(get_executed_plan(df))
        return original_write(df)

    monkeypatch.setattr(type(sales_df), "write", property(capture_write_plan))
    summary = {
        row.file_name: row
        for row in write_report_per_config(
            configs, sales_df, customers_df, tmp_path
        ).collect()
    }
    assert plans and not [plan for plan in plans if "Exchange" in plan]

    pairs = [
        (sale, customer)
        for sale in range(300)
        for customer in range(20)
        if sale % 12 == customer % 10
    ]
    for name, threshold in thresholds.items():
        expected = [
            (f"{s % 12 or ''}", f"{s}.0", f"{c % 10 or ''}", f"n{c}")
            for s, c in pairs
            if s >= threshold
        ]
        header, records = read_csv_parts(
            Path(config_folders(tmp_path, name).reports, "reporte.csv")
        )
        assert header == ["cliente_id", "monto", "id", "nombre"]
        assert_same_rows(records, expected)
        assert (summary[name].filas_procesadas, summary[name].filas_filtradas) == (
            len(pairs),
            len(expected),
        )


def test_colocated_join_count_avoids_hash_repartitioning(spark, plain_shuffles):
    sales_df = spark.range(300).selectExpr(
        "id % 12 AS cliente_id", "double(id) AS monto"
    )
    counts = report.count_joined_rows(
        *colocate(sales_df, spark.range(6), "cliente_id", "id"), [0, 240]
    )
    assert "Exchange hashpartitioning" not in get_executed_plan(counts)
    assert tuple(counts.first()) == (150, [150, 30])


def test_colocate_spreads_hot_key_across_buckets(spark, tiny_slices):
    skewed_df = spark.range(4000, numPartitions=16).selectExpr(
        "if(id % 10 = 0, id, 7) AS ref"
    )
    bucketed_left, bucketed_right = colocate(skewed_df, spark.range(4000), "ref", "id")
    assert bucketed_left.filter("ref = 7").distinct().count() >= 8
    assert inner_join(bucketed_left, bucketed_right, "ref", "id").count() == 4000


def test_high_bucket_count_writes_one_file_per_bucket_and_preserves_session_state(
    spark,
):
    initial_state = (
        spark.conf.getAll,
        spark.catalog.listTables(),
        spark.catalog.listTables("global_temp"),
    )
    table = materialize_bucketed(
        spark.range(5000, numPartitions=4), "id", MAX_OPEN_BUCKETS + 1
    )
    assert len(table.inputFiles()) == MAX_OPEN_BUCKETS + 1
    assert_same_rows(table, spark.range(5000))
    assert (
        spark.conf.getAll,
        spark.catalog.listTables(),
        spark.catalog.listTables("global_temp"),
    ) == initial_state


def test_bucketed_table_supports_glob_characters_in_path(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "tillworks.scratch.shared_folder", lambda _: str(tmp_path / "it's [a] {b}")
    )
    with scratch_scope(spark):
        assert_same_rows(
            materialize_bucketed(spark.range(10), "id", 2), spark.range(10)
        )
