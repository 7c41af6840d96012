"""Tests for sales job output, failure recovery and idempotency."""

import json
from collections import Counter
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tests import plain
from tests.helpers import (
    Stopped,
    assert_same_rows,
    create_df,
    read_part_texts,
    read_csv_parts,
    run_sql,
    stop_before,
    read_table_rows,
    write_files,
)
from tillworks import cli
from tillworks.plans.sales import queries, report, sql
from tillworks.plans.sales.customers import customer_table
from tillworks.plans.sales.editions import config_folders
from tillworks.plans.sales.loads import SalesLoader
from tillworks.plans.sales.maintenance import IncrementalReport, RefreshedReport
from tillworks.plans.sales.report import ReportFolders
from tillworks.sources.folders import read_packed
from tillworks.sources.parameters import ReportParameters, load_parameters
from tillworks.sources.scans import csv_scan
from tillworks.sources.tables import read_table, read_tables


@pytest.fixture
def small_shop(tmp_path):
    """Write a small synthetic dataset and return the CLI arguments for the report command."""
    sales = """[
      {"cliente_id": 1, "producto": "Raqueta", "monto": 180.5, "canal": "web", "nombre": "regalo"},
      {"cliente_id": 2, "producto": "Gorra", "monto": 12, "canal": {"caja": 3}},
      {"cliente_id": 9, "producto": "Red", "monto": 75},
      {"cliente_id": "C-1", "producto": "Red", "monto": 75}
    ]"""
    customers = "id,nombre,edad\n1,Inés,31\n2,Teo,NA\n3,Uma,40\n"
    write_files(
        tmp_path,
        {"p.yaml": "umbral_monto: 50\nreporte_nombre: dia.csv", "c.csv": customers},
    )
    write_files(tmp_path / "sales", {"a.json": sales, "cut.json": '[{"monto": 99'})
    paths = {
        "params": "p.yaml",
        "customers": "c.csv",
        "sales": "sales",
        "reports": "reports",
        "logs": "logs",
    }
    return [
        "report",
        *[f"--{option}={tmp_path / name}" for option, name in paths.items()],
    ]


def test_report_end_to_end(spark, small_shop, tmp_path):
    assert cli.main(small_shop) == 0
    header, records = read_csv_parts(tmp_path / "reports/dia.csv")
    assert header == report.REPORT_COLUMNS and records == [
        ["1", "Raqueta", "180.5", "1", "Inés", "31"]
    ]
    run_log = (tmp_path / "logs/run.log").read_text()
    assert (
        run_log
        == "Job ejecutado correctamente.\nFilas procesadas: 2\nFilas filtradas: 1\n"
    )
    quarantine = spark.read.parquet(str(tmp_path / "logs/quarantine")).drop("raw")
    expected = [
        ("ventas", "a.json", 3, "cliente_id is not a bigint"),
        ("ventas", "cut.json", None, "not a JSON array"),
    ]
    assert_same_rows(quarantine, expected)


def test_hidden_files_are_loaded_and_empty_files_are_quarantined(
    spark, small_shop, tmp_path
):
    write_files(
        tmp_path / "sales",
        {"_late.json": '[{"cliente_id": 3, "monto": 60}]', "empty.json": ""},
    )
    assert cli.main(small_shop) == 0
    assert ["3", "", "60.0", "3", "Uma", "40"] in read_csv_parts(
        tmp_path / "reports/dia.csv"
    )[1]
    rejected_files = spark.read.parquet(str(tmp_path / "logs/quarantine")).where(
        "pos IS NULL"
    )
    assert_same_rows(
        rejected_files.select("file_name"), [("cut.json",), ("empty.json",)]
    )


def test_fractional_key_does_not_make_large_inferred_keys_collide(
    spark, small_shop, tmp_path
):
    large_id = 2**53
    write_files(
        tmp_path,
        {"c.csv": f"id,nombre\n{large_id},Ana\n{large_id + 1},Teo\n1,Inés\n2,Uma\n"},
    )
    sales = [{"cliente_id": key, "monto": 60} for key in (large_id + 1, 1.5, 2.0)]
    write_files(tmp_path / "sales", {"a.json": json.dumps(sales)})
    assert cli.main([*small_shop, "--infer-schema"]) == 0
    expected = [
        ["2", "60", "2", "Uma"],
        [str(large_id + 1), "60", str(large_id + 1), "Teo"],
    ]
    assert sorted(read_csv_parts(tmp_path / "reports/dia.csv")[1]) == expected
    bad_records = spark.read.parquet(str(tmp_path / "logs/quarantine")).where(
        "pos IS NOT NULL"
    )
    assert_same_rows(
        bad_records.select("pos", "reason"), [(1, "cliente_id is not a bigint")]
    )


def test_single_file_report_matches_pandas_output(spark, small_shop, tmp_path):
    sales = [
        {"cliente_id": n * 7 % 5, "producto": f"p{n}", "monto": 250.5 - 10 * n}
        for n in range(30)
    ]
    write_files(
        tmp_path,
        {"c.csv": 'id,nombre,edad\n3,Uma,40\n1,"Sanz, Inés",31\n4,Teo,9\n3,Ana,18\n'},
    )
    write_files(tmp_path / "sales", {"a.json": json.dumps(sales)})
    assert cli.main([*small_shop, "--single-file"]) == 0
    merged = pd.DataFrame(sales).merge(
        pd.read_csv(tmp_path / "c.csv"), left_on="cliente_id", right_on="id"
    )
    assert read_part_texts(tmp_path / "reports/dia.csv") == [
        merged.query("monto >= 50").to_csv(index=False)
    ]


def test_inferred_schema_report_passes_extra_fields_through(
    spark, small_shop, tmp_path
):
    write_files(
        tmp_path, {"c.csv": "id,nombre,socio,Nombre\n1,Inés,true,I\n2,Teo,,T\n"}
    )
    assert cli.main([*small_shop, "--infer-schema"]) == 0
    assert read_csv_parts(tmp_path / "reports/dia.csv") == (
        [
            "cliente_id",
            "producto",
            "monto",
            "canal",
            "nombre_x",
            "id",
            "nombre_y",
            "socio",
            "Nombre.1",
        ],
        [["1", "Raqueta", "180.5", "web", "regalo", "1", "Inés", "true", "I"]],
    )
    assert spark.read.parquet(str(tmp_path / "logs/quarantine")).count() == 2


def test_inferred_schema_report_joins_all_records_with_valid_key_and_amount(
    spark, data_dir
):
    threshold = load_parameters(spark, f"{data_dir}/param_files.parquet").threshold
    id_counts = Counter(
        key
        for file in read_table_rows(data_dir, "clientes_files")
        for key in plain.parse_customer_ids(file["body"])
    )
    arrays = [
        plain.parse_strict_json(file["body"], list) or []
        for file in read_table_rows(data_dir, "ventas_files")
    ]
    sales = [
        (sale.get("cliente_id"), sale.get("monto"))
        for array in arrays
        for sale in array
        if type(sale) is dict
    ]
    expected = [
        (None if key is None else int(key), float(amount))
        for key, amount in sales
        if type(key) in (int, float, type(None))
        and type(amount) in (int, float)
        and amount >= threshold
        for _ in range(id_counts[key])
    ]
    report_df = queries.sales_report_inferred_schema(spark, data_dir)
    assert_same_rows(
        report_df.select("cliente_id", col("monto").cast("double")), expected
    )


@pytest.mark.parametrize(
    "parameters", ["reporte_nombre: '..'", "umbral_monto: mucho", "# nothing"]
)
def test_invalid_parameters_produce_no_output(spark, small_shop, tmp_path, parameters):
    write_files(tmp_path, {"p.yaml": parameters})
    assert cli.main(small_shop) == cli.EXIT_BAD_INPUT
    assert not (tmp_path / "reports").exists() and not (tmp_path / "logs").exists()


def test_run_log_is_written_only_after_report_succeeds(spark, tmp_path):
    sales = spark.range(40).selectExpr("1L AS cliente_id", "60d AS monto", "id AS n")
    customers = create_df(spark, [(1,)], "id bigint")
    folders = ReportFolders.under(tmp_path)
    failing_sales = sales.withColumn("n", expr("if(n = 39, raise_error('killed'), n)"))
    with pytest.raises(Exception, match="killed"):
        report.publish_report(failing_sales, customers, ReportParameters(), folders)
    assert not Path(folders.logs).exists()
    report.publish_report(sales, customers, ReportParameters(), folders)
    assert len(read_csv_parts(tmp_path / "reports/reporte.csv")[1]) == 40


def test_written_report_matches_returned_dataframe(spark, shop_dir, tmp_path):
    report_df = queries.sales_report(spark, shop_dir, tmp_path)
    assert_same_rows(
        csv_scan(spark, str(tmp_path / "reports/*"), report_df.schema, multi_line=True),
        report_df,
    )
    assert (
        (tmp_path / "logs/run.log")
        .read_text()
        .endswith(f"Filas filtradas: {report_df.count()}\n")
    )


def test_writes_one_report_per_valid_config(spark, hostile_dir, tmp_path):
    valid_configs = (
        queries.sales_report_per_config(spark, hostile_dir, tmp_path)
        .where("is_valid")
        .collect()
    )
    assert len(list(tmp_path.iterdir())) == len(valid_configs) == 4
    for config in valid_configs:
        folders = config_folders(tmp_path, config.file_name)
        assert (
            len(read_csv_parts(Path(folders.reports, config.reporte_nombre))[1])
            == config.filas_filtradas
        )
        assert (
            Path(folders.logs, "run.log")
            .read_text()
            .endswith(f": {config.filas_filtradas}\n")
        )


@pytest.mark.parametrize("single_file", [False, True])
def test_ordered_export_preserves_row_order(
    spark, hostile_dir, tmp_path, tiny_slices, single_file
):
    rows = sorted(
        queries.sales_report_in_order(
            spark, hostile_dir, tmp_path, single_file
        ).collect()
    )
    header, records = read_csv_parts(tmp_path / "reports/reporte.csv")
    assert header == report.REPORT_COLUMNS
    assert records == [
        ["" if value is None else str(value) for value in row[1:]] for row in rows
    ]
    assert (
        not single_file or len(read_part_texts(tmp_path / "reports/reporte.csv")) == 1
    )


def test_clean_report_accounts_for_every_qualifying_sale(
    spark, hostile_dir, tmp_path, tiny_slices
):
    n_reported = queries.sales_report_clean(spark, hostile_dir, tmp_path).count()
    n_orphans = spark.read.parquet(str(tmp_path / "no_customer")).count()
    n_duplicates = (
        spark.read.parquet(str(tmp_path / "repeats")).agg(F.sum("n_dropped")).first()[0]
    )
    assert n_reported + n_orphans + n_duplicates == len(
        run_sql(hostile_dir, sql.SALES_AT_THRESHOLD).fetchall()
    )


def test_sales_files_are_loaded_exactly_once(spark, hostile_dir, tmp_path, monkeypatch):
    files = read_packed(spark, hostile_dir, "ventas_files")
    loader = SalesLoader(spark, tmp_path / "stopped")
    with stop_before(monkeypatch, loader.sales), pytest.raises(Stopped):
        loader.load(files.where("file_name < 'b'"))
    loader.load(files)
    baseline_loader = SalesLoader(spark, tmp_path / "at_once")
    assert_same_rows(loader.load(files), baseline_loader.load(files))
    assert_same_rows(loader.quarantine.read(), baseline_loader.quarantine.read())


def test_customer_upsert_is_idempotent(spark, hostile_dir, tmp_path):
    first_result = queries.customers_upsert(spark, hostile_dir, tmp_path).drop("action")
    assert_same_rows(
        queries.customers_upsert(spark, hostile_dir, tmp_path).drop("action"),
        first_result,
    )
    assert_same_rows(
        customer_table(read_table(spark, hostile_dir, "clientes"), tmp_path).read(),
        first_result,
    )
    assert (
        not spark.read.parquet(str(tmp_path / "quarantine"))
        .where("reason = 'no id'")
        .isEmpty()
    )


def test_incremental_report_handles_restarts_and_late_arriving_data(
    spark, hostile_dir, tmp_path, monkeypatch
):
    sales, customers = read_tables(spark, hostile_dir, "ventas", "clientes")
    job = IncrementalReport(spark, tmp_path)
    job.extend(sales.where("lote between 30 and 60"), customers)
    with stop_before(monkeypatch, job.report), pytest.raises(Stopped):
        job.extend(sales.where("lote between 30 and 120"), customers)
    assert job.ledger().count() == 4

    restarted_job = IncrementalReport(spark, tmp_path)
    restarted_job.extend(sales, customers, n_increments=2)
    restarted_job.extend(sales, customers)
    assert_same_rows(
        restarted_job.report.read(), run_sql(hostile_dir, sql.REPORT_ROWS).fetchall()
    )
    assert_same_rows(
        restarted_job.ledger(),
        run_sql(hostile_dir, sql.SALES_REPORT_INCREMENTAL).fetchall(),
    )


def test_refreshed_report_matches_full_rebuild(
    spark, hostile_dir, tmp_path, monkeypatch
):
    sales, customers = read_tables(spark, hostile_dir, "ventas", "clientes")
    files = read_packed(spark, hostile_dir, "clientes_files")
    job = RefreshedReport(sales, customers, tmp_path)
    initial_rows = job.read().collect()
    with stop_before(monkeypatch, job.rows), pytest.raises(Stopped):
        job.refresh(files)
    assert_same_rows(job.read(), initial_rows)

    restarted_job = RefreshedReport(sales, customers, tmp_path)
    assert restarted_job.refresh(files).isEmpty()
    rebuilt_df = report.build_sales_report(
        sales, queries.customers_upsert(spark, hostile_dir)
    )
    assert_same_rows(
        restarted_job.read(), rebuilt_df.select(restarted_job.read().columns)
    )
