import json
import random
from datetime import datetime
from pathlib import Path

import pandas as pd
import pytest

from tests import plain
from tests.helpers import (
    assert_same_rows,
    create_df,
    read_part_texts,
    read_csv_parts,
    read_mapping_parts,
    settings,
    write_files,
)
from tillworks.sources import deliveries, sinks, versioned
from tillworks.sources.documents import json_docs_scan, mapping_scan
from tillworks.sources.folders import read_folder
from tillworks.sources.inference import infer_json_records
from tillworks.sources.parameters import ReportParameters, read_all_parameters
from tillworks.sources.scans import csv_scan, json_array_scan
from tillworks.sources.sinks import csv_report_sink, json_sink
from tillworks.sources.tables import FILES_SCHEMA
from tillworks.sources.versioned import VersionedTable

EDGE_CASE_NAMES = [
    'a,"b"',
    " ñ ",
    "dos\nlíneas",
    "crlf\r\nend",
    "cr\ronly",
    "c\\",
    '\\"',
    "#x",
    "😀",
]


def test_csv_report_round_trip(spark, tmp_path):
    rows = [
        (name, n, datetime(2025, 3, 30, 2, 30, 0, n))
        for n, name in enumerate([*EDGE_CASE_NAMES, None])
    ]
    df = create_df(spark, rows, "nombre string, id bigint, fecha timestamp_ntz")
    path = csv_report_sink(df, tmp_path, "r.csv")
    assert_same_rows(csv_scan(spark, path, df.schema, multi_line=True), rows)
    assert sorted(record[0] for record in read_csv_parts(path)[1]) == sorted(
        [*EDGE_CASE_NAMES, ""]
    )


def test_csv_report_matches_pandas_output(spark, tmp_path):
    amounts = [
        120.5,
        45.0,
        1e7,
        26517596.99,
        0.0005,
        float("nan"),
        None,
        -0.25,
        123456789012345.6,
    ]
    rows = [(n, 'a,"b"' if n % 2 else " ñ", amount) for n, amount in enumerate(amounts)]
    path = csv_report_sink(
        create_df(spark, rows, "n bigint, t string, x double"),
        tmp_path,
        "r.csv",
        "n",
        single_file=True,
    )
    assert read_part_texts(path) == [
        pd.DataFrame(rows, columns=["n", "t", "x"]).to_csv(index=False)
    ]


def test_csv_part_file_names_follow_sort_order(spark, tmp_path):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        descending_df = spark.range(999, -1, -1).selectExpr("id", "-id AS x")
        path = csv_report_sink(descending_df, tmp_path, "r", "id", columns=["x"])
    assert len(read_part_texts(path)) > 1
    assert read_csv_parts(path) == (["x"], [[str(-n)] for n in range(1000)])


def test_large_csv_report_is_split_for_parallel_reads(spark, tmp_path):
    n_rows = 600_000
    df = spark.range(n_rows, numPartitions=1).selectExpr("id", r"'a\nb' AS text")
    path = csv_report_sink(df, tmp_path, "parts")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        partition_ids_df = csv_scan(spark, path, df.schema, multi_line=True).selectExpr(
            "spark_partition_id() AS task"
        )
        partition_sizes = [
            size for _, size in partition_ids_df.groupBy("task").count().collect()
        ]
    assert sum(partition_sizes) == n_rows and max(partition_sizes) < n_rows / 2
    assert read_csv_parts(path) == (
        ["id", "text"],
        [[str(n), "a\nb"] for n in range(n_rows)],
    )
    assert (
        len(read_part_texts(csv_report_sink(df, tmp_path, "whole", single_file=True)))
        == 1
    )


def test_sink_overwrites_only_previous_output(spark, tmp_path):
    csv_report_sink(spark.range(50), tmp_path, "r.csv")
    assert read_csv_parts(csv_report_sink(spark.range(0), tmp_path, "r.csv")) == (
        ["id"],
        [],
    )
    write_files(tmp_path / "mine", {"notes.txt": "keep"})
    for out_dir, name in ((tmp_path, "mine"), (tmp_path / "mine", "notes.txt")):
        with pytest.raises(FileExistsError):
            csv_report_sink(spark.range(1), out_dir, name)
    assert (tmp_path / "mine" / "notes.txt").read_text() == "keep"


@pytest.mark.parametrize("name", ["", ".", "..", "a/b", "a\\b", None])
def test_report_name_rejects_path_traversal(spark, tmp_path, name):
    with pytest.raises(ValueError):
        csv_report_sink(spark.range(1), tmp_path, name)
    with pytest.raises(ValueError):
        ReportParameters.from_mapping({"reporte_nombre": name})


def test_parameter_defaults_apply_only_to_missing_keys():
    assert ReportParameters.from_yaml("zona: sur") == ReportParameters(
        50, "reporte.csv"
    )
    assert ReportParameters.from_yaml("umbral_monto: 0").threshold == 0
    for text in ("", "umbral_monto:", "umbral_monto: 1" + "0" * 400):
        with pytest.raises(ValueError):
            ReportParameters.from_yaml(text)


def test_csv_scan_infers_wide_types_and_missing_values(spark, tmp_path):
    text = (
        "id,edad,peso,alta,socio\n1,NA,1.5,2025-01-06,True\n2,30,2,2025-01-07,false\n"
    )
    folder = write_files(tmp_path, {"a.csv": text})
    inferred_df = csv_scan(spark, folder, na_values=["NA"])
    assert [dtype for _, dtype in inferred_df.dtypes] == [
        "bigint",
        "bigint",
        "double",
        "string",
        "boolean",
    ]
    assert_same_rows(
        inferred_df,
        [(1, None, 1.5, "2025-01-06", True), (2, 30, 2.0, "2025-01-07", False)],
    )
    assert_same_rows(
        csv_scan(spark, folder, inferred_df.schema, na_values=["NA"]), inferred_df
    )
    assert dict(csv_scan(spark, folder).dtypes)["edad"] == "string"
    with pytest.raises(Exception, match="header does not conform"):
        csv_scan(
            spark, folder, "edad int, id int, peso double, alta string, socio string"
        ).collect()


@pytest.mark.parametrize("na_values", [None, ["NA"]])
@pytest.mark.parametrize("record", ["1,Sanz, Ana,31", "1,Ana,treinta"])
def test_csv_scan_fails_on_wrong_field_count_or_type(
    spark, tmp_path, record, na_values
):
    folder = write_files(tmp_path, {"a.csv": f"id,nombre,edad\n{record}\n"})
    with settings(spark, {"spark.sql.ansi.enabled": "false"}), pytest.raises(
        Exception, match="Sanz|treinta"
    ):
        csv_scan(
            spark, folder, "id bigint, nombre string, edad bigint", na_values
        ).select("edad").collect()


def test_json_array_scan_applies_schema(spark, tmp_path):
    text = '[\n {"monto": 5, "producto": "a"},\n {"producto": "b"}\n]'
    folder = write_files(tmp_path, {"a.json": text, "b.json": "[]"})
    assert_same_rows(
        json_array_scan(spark, folder, "producto string, monto double"),
        [("a", 5.0), ("b", None)],
    )


def test_read_folder_preserves_file_names_and_contents(spark, tmp_path):
    bodies = {
        "a b+c%20ñ.json": "\ufeffone\r\ntwo\n",
        "[x].csv": "😀",
        "_late.json": "[]",
        ".x": "",
        "empty": "",
    }
    folder = write_files(tmp_path / "in [1]", {**bodies, "_SUCCESS": ""})
    assert_same_rows(read_folder(spark, folder), bodies.items())
    assert_same_rows(read_folder(spark, f"{folder}/_late.json"), [("_late.json", "[]")])


def test_read_all_parameters_has_no_file_limit(spark):
    files_df = spark.range(1001).selectExpr(
        "string(id) AS file_name", "if(id = 7, 'umbral_monto: 5', '') AS body"
    )
    parsed = read_all_parameters(files_df)
    assert len(parsed) == 1001 and {
        name: params.threshold for name, params in parsed.items() if params
    } == {"7": 5}


def test_schema_inference_has_no_field_limit(spark):
    record = {"id": 1} | {f"field{n}": n for n in range(1000)}
    records_df = infer_json_records(
        create_df(spark, [("a.json", json.dumps([record]))], FILES_SCHEMA), ["id"]
    )
    assert records_df.first().record.asDict() == record


def test_document_scan_fails_on_or_skips_corrupt_files(spark, tmp_path):
    bodies = {
        "a.json": '\ufeff{"name": "a", "x": [1]}',
        "b.json": "{}",
        "c.json": "{",
        "d.txt": "{",
    }
    folder = write_files(tmp_path, bodies)
    assert_same_rows(
        json_docs_scan(spark, folder, on_corrupt="skip"),
        [("a.json", "a", '{"name": "a", "x": [1]}')],
    )
    with pytest.raises(Exception, match="c.json"):
        json_docs_scan(spark, folder).collect()
    assert json_docs_scan(spark, str(tmp_path / "missing")).isEmpty()


def test_large_mapping_is_split_into_part_files(spark, tmp_path, monkeypatch):
    mapping = {f'año "{n}"': 2**62 + n for n in range(50)}
    jobs_df = create_df(spark, mapping.items(), "name string, job_id bigint")
    json_text = Path(
        json_sink(jobs_df, str(tmp_path / "ids.json"), ("name", "job_id"))
    ).read_text()
    assert json.loads(json_text) == mapping and "año" in json_text

    monkeypatch.setattr(sinks, "ENTRIES_PER_PART", 10)
    folder = json_sink(jobs_df, str(tmp_path / "ids"), ("name", "job_id"))
    assert len(read_part_texts(folder)) == 5 and read_mapping_parts(folder) == mapping
    assert_same_rows(mapping_scan(spark, folder).drop("file_name"), mapping.items())
    assert list(
        read_mapping_parts(json_sink(jobs_df, folder, ("name", "job_id"), "job_id"))
    ) == list(mapping)
    with pytest.raises(FileNotFoundError):
        mapping_scan(spark, str(tmp_path / "missing"))


def test_single_mapping_file_has_no_size_limit_and_preserves_order(spark, tmp_path):
    jobs_df = spark.range(100_000, -1, -1).selectExpr("string(id) AS name", "id")
    json_text = Path(
        json_sink(jobs_df, str(tmp_path / "ids.json"), ("name", "id"), order_by="id")
    ).read_text()
    assert list(json.loads(json_text).items()) == [(str(n), n) for n in range(100_001)]


def test_csv_parsing_matches_stdlib_on_random_input(spark):
    rng = random.Random(9)
    tokens = [
        "1",
        "-2",
        "a",
        " ",
        ",",
        ",",
        "\n",
        "\r\n",
        '"',
        '""',
        '"a,\n"',
        "NA",
        "\\",
        "\r",
        "\x85",
    ]
    bodies = [
        "id,nombre,edad\n" + "".join(rng.choices(tokens, k=rng.randrange(9)))
        for _ in range(4000)
    ]
    files = [{"file_name": str(n), "body": body} for n, body in enumerate(bodies)]
    valid_df = deliveries.get_valid_records(
        deliveries.csv_records(create_df(spark, files, FILES_SCHEMA))
    )
    assert_same_rows(valid_df, plain.parse_valid_records(files, plain.customer_file))


def test_versioned_table_ignores_incomplete_and_replayed_writes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "COMPACT_AFTER", 2)
    table = VersionedTable(spark, tmp_path, "k bigint, v bigint", "k")
    assert table.read().isEmpty()
    for version in range(3):
        assert table.upsert(
            create_df(spark, [(0, version), (version + 1, version)], table.schema),
            version,
        )
    assert not table.upsert(create_df(spark, [(0, 99)], table.schema), 2)
    with pytest.raises(Exception, match="killed"):
        table.replace(
            spark.range(9).selectExpr(
                "id AS k", "if(id = 8, raise_error('killed'), id) AS v"
            )
        )
    assert_same_rows(table.read(), [(0, 2), (1, 0), (2, 1), (3, 2)])
    assert_same_rows(table.read(as_of=0), [(0, 0), (1, 0)])
    assert table.history().count() == 4
