"""Test the outputs of job deployment, listing and monitoring, and their handling of missing input."""

import json
import zlib
from datetime import datetime, timedelta

import pytest

from tests import plain
from tests.helpers import (
    assert_same_rows,
    create_df,
    read_part_texts,
    read_mapping_parts,
    run_sql,
    read_table_rows,
    write_files,
)
from tillworks import cli
from tillworks.plans.catalog import queries as catalog
from tillworks.plans.catalog import sql as catalog_sql
from tillworks.plans.catalog.deploy import deploy, catalog_table
from tillworks.plans.catalog.replies import archive_responses
from tillworks.plans.logs import queries as logs
from tillworks.plans.logs.chunks import decode_log_chunks, build_manifest
from tillworks.plans.runs import queries as runs
from tillworks.plans.runs.outcomes import run_outcomes
from tillworks.sources import sinks
from tillworks.sources.tables import SCHEMAS, read_table

NOON = datetime(2025, 1, 6, 12)


@pytest.fixture
def pages(spark):
    jobs = [{"job_id": 1, "name": "a"}, {"job_id": 2, "settings": {"name": "año"}}]
    return create_df(spark, [{"page_no": 0, "jobs": jobs}], SCHEMAS["listing_pages"])


def test_redeploy_preserves_job_ids_and_specs(spark, pages, tmp_path):
    bodies = {
        "1.json": '{"name": "año", "x": 1}',
        "2.json": '{"name": "c"}',
        "3.json": "{",
        "4.json": "{}",
    }
    specs_dir = write_files(tmp_path / "specs", bodies)
    mapping_path = str(tmp_path / "mapping")
    store_dir = str(tmp_path / "store")
    first_result = deploy(pages, specs_dir, mapping_path, store_dir)
    new_id = first_result.filter("name = 'c'").first().job_id
    assert read_mapping_parts(mapping_path) == {"año": 2, "c": new_id}
    changes = "".join(read_part_texts(tmp_path / "store/changes")).splitlines()
    assert sorted(changes) == [f"create c -> {new_id}", "reset  año -> 2"]
    skipped = spark.read.parquet(f"{store_dir}/skipped").drop("document")
    assert_same_rows(skipped, [("3.json", "corrupt"), ("4.json", "nameless")])

    initial_rows = catalog_table(spark, store_dir).read().collect()
    second_result = deploy(pages, specs_dir, mapping_path, store_dir)
    assert_same_rows(
        second_result.select("name", "action"),
        [("a", "keep"), ("año", "reset"), ("c", "reset")],
    )
    assert catalog_table(spark, store_dir).written_in(1).isEmpty()
    assert_same_rows(catalog_table(spark, store_dir).read(), initial_rows)

    deploy(pages, str(tmp_path / "missing"), mapping_path, store_dir)
    assert read_part_texts(mapping_path) == ["{}\n"]
    assert_same_rows(catalog_table(spark, store_dir).read(), initial_rows)


def test_deploy_orders_mapping_by_first_spec_file_per_job(spark, pages, tmp_path):
    names = {"1.json": "z", "2.json": "año", "3.json": "z", "_base.json": "b"}
    specs_dir = write_files(
        tmp_path / "specs",
        {file: json.dumps({"name": name}) for file, name in names.items()},
    )
    deploy(pages, specs_dir, str(tmp_path / "ids.json"), str(tmp_path / "store"))
    assert list(json.loads((tmp_path / "ids.json").read_text())) == ["z", "año", "b"]


def test_mapping_round_trip_preserves_entry_order(
    spark, hostile_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(sinks, "ENTRIES_PER_PART", 5)
    rows = (
        catalog.handover_order(spark, hostile_dir, tmp_path).orderBy("place").collect()
    )
    job_ids = {
        name: job_id
        for name, _, job_id, _ in run_sql(
            hostile_dir, catalog_sql.DEPLOYMENT_PLAN
        ).fetchall()
    }
    for source in ("deploy", "listing"):
        expected = [
            (row.name, job_ids[row.name]) for row in rows if row.source == source
        ]
        assert list(read_mapping_parts(tmp_path / source).items()) == expected


def test_archive_preserves_unknown_fields(spark, tmp_path):
    entries = [
        {"job_id": 7, "new": {"año": ['a\\":null', 1.5, True, None, {}], "": ""}},
        None,
        {"job_id": "x"},
    ]
    bodies = [
        (9, json.dumps({"jobs": entries[1:]})),
        (2, json.dumps({"jobs": entries[:1]})),
        (5, "{}"),
    ] * 2
    archived = archive_responses(
        create_df(spark, bodies, "page_no bigint, body string"), str(tmp_path)
    )
    assert_same_rows(
        archived.drop("entry"), [(1, 2, 7, 5), (2, 9, None, 0), (3, 9, None, 1)]
    )
    text = "".join(read_part_texts(tmp_path))
    assert list(map(json.loads, text.splitlines())) == entries and "año" in text


def test_strict_deploy_fails_on_corrupt_spec(spark, hostile_dir, tmp_path):
    input_args = [f"--data={hostile_dir}", f"--specs={hostile_dir}/spec_files.parquet"]
    args = [*input_args, f"--out={tmp_path}", f"--mapping={tmp_path}/ids.json"]
    assert cli.main(["deploy", *args, "--strict"]) == cli.EXIT_BAD_INPUT
    assert not list(tmp_path.iterdir())


def test_list_overwrites_mapping_only_when_requested(spark, hostile_dir, tmp_path):
    mapping_path = tmp_path / "ids.json"
    mapping_path.write_text("{}")
    path_args = [
        f"--data={hostile_dir}",
        f"--out={tmp_path}",
        f"--mapping={mapping_path}",
    ]
    args = ["list", *path_args, "--name=Cierre Diario", "--match-case"]
    assert cli.main(args) == 0
    assert mapping_path.read_text() == "{}" and not (tmp_path / "full_mapping").exists()
    preview_rows = [
        json.loads(line).values()
        for line in "".join(read_part_texts(tmp_path / "preview")).splitlines()
    ]
    assert_same_rows(
        preview_rows, run_sql(hostile_dir, catalog_sql.LISTING_PREVIEW).fetchall()
    )
    n_entries = len(run_sql(hostile_dir, catalog_sql.LISTED_ENTRIES).fetchall())
    assert "".join(read_part_texts(tmp_path / "listing")).count("\n") == n_entries

    assert cli.main([*args, "--write-mapping", "--write-full-mapping"]) == 0
    assert list(json.loads(mapping_path.read_text())) == ["Cierre Diario"]
    assert read_mapping_parts(tmp_path / "full_mapping") == dict(
        run_sql(hostile_dir, catalog_sql.CATALOG).fetchall()
    )


def test_snapshot_is_unescaped_json_in_listing_order(
    spark, hostile_dir, tmp_path, tiny_slices
):
    snapshot = catalog.listing_snapshot(spark, hostile_dir, tmp_path)
    text = "".join(read_part_texts(tmp_path / "snapshot"))
    assert "😀" in text and "ñ" in text
    assert [tuple(json.loads(line).values()) for line in text.splitlines()] == sorted(
        snapshot.collect()
    )


def test_scans_report_invalid_files(spark, hostile_dir, tmp_path):
    statuses = catalog.spec_files_scan(spark, hostile_dir, tmp_path)
    invalid_specs = statuses.filter("status in ('corrupt', 'nameless')").select(
        "file_name"
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "quarantine")).select("file_name"),
        invalid_specs,
    )
    effective_specs = spark.read.parquet(str(tmp_path / "used")).select(
        "file_name", "name", "spec"
    )
    assert_same_rows(
        effective_specs, run_sql(hostile_dir, catalog_sql.EFFECTIVE_SPECS).fetchall()
    )

    catalog.mapping_files_scan(spark, hostile_dir, tmp_path)
    files = read_table_rows(hostile_dir, "mapping_files")
    invalid_mappings = [
        (file["file_name"],)
        for file in files
        if plain.parse_strict_json(file["body"], dict) is None
    ]
    assert_same_rows(spark.read.parquet(str(tmp_path / "unreadable")), invalid_mappings)


def test_run_outcomes_at_timeout_boundary(spark):
    def make_poll(run_id, seconds, life_cycle_state, result_state=None):
        state = {"life_cycle_state": life_cycle_state, "result_state": result_state}
        return {
            "run_id": run_id,
            "seq": int(seconds),
            "ts": NOON + timedelta(seconds=seconds),
            "state": state,
        }

    final_polls = [
        make_poll(1, 60, "TERMINATED", "SUCCESS"),
        make_poll(2, 60.000001, "TERMINATED", "SUCCESS"),
        make_poll(3, 5, "TERMINATED"),
        make_poll(4, 5, "SKIPPED"),
    ]
    polls = create_df(
        spark,
        [make_poll(run_id, 0, "RUNNING") for run_id in (1, 2, 3, 4)] + final_polls,
        SCHEMAS["run_polls"],
    )

    def collect_outcomes(**options):
        return [
            row.outcome
            for row in sorted(run_outcomes(polls, timeout_s=60, **options).collect())
        ]

    assert collect_outcomes() == ["SUCCESS", "TIMEOUT", "FAILED", "TIMEOUT"]
    assert collect_outcomes(as_of=NOON + timedelta(seconds=60)) == [
        "SUCCESS",
        "ACTIVE",
        "FAILED",
        "ACTIVE",
    ]


def test_monitor_exit_code_reflects_overall_result(spark, hostile_dir, tmp_path):
    args = ["monitor", f"--data={hostile_dir}", f"--out={tmp_path}"]
    assert cli.main([*args, f"--mappings={tmp_path}/missing"]) == cli.EXIT_BAD_INPUT
    assert cli.main([*args, "--job-id=7"]) == 1
    assert (tmp_path / "verdict.txt").read_text().startswith("FAILED")
    assert not spark.read.parquet(str(tmp_path / "log_paths")).isEmpty()
    assert cli.main([*args, "--job-id=123456"]) == 0
    outcomes = spark.read.parquet(str(tmp_path / "outcomes"))
    assert_same_rows(
        outcomes, [(None, "JOB", None, 123456, "NOT_LAUNCHED", None, None)]
    )


def test_release_resumes_from_monitor_stage(spark, hostile_dir, tmp_path):
    with pytest.raises(FileNotFoundError):
        runs.deploy_then_monitor(spark, hostile_dir, tmp_path, skip_deploy=True)
    full_run_rows = runs.deploy_then_monitor(spark, hostile_dir, tmp_path).collect()
    assert_same_rows(
        runs.deploy_then_monitor(spark, hostile_dir, tmp_path, skip_deploy=True),
        full_run_rows,
    )
    assert catalog_table(spark, tmp_path).last_version() == 0


@pytest.mark.parametrize("segment_bytes", [4, 37])
def test_log_reassembly_is_independent_of_segment_size(
    spark, hostile_dir, tiny_slices, segment_bytes
):
    segments = decode_log_chunks(
        read_table(spark, hostile_dir, "log_chunks"), segment_bytes=segment_bytes
    )
    rows = sorted(segments.collect())
    manifest = {row[:2]: row for row in build_manifest(segments).collect()}
    assert max(row.n_bytes for row in rows) <= segment_bytes + 3
    for log_key, chunks in plain.group_log_chunks(
        read_table_rows(hostile_dir, "log_chunks")
    ).items():
        data = b"".join(chunk for _, chunk in chunks)
        assert "".join(row.text for row in rows if row[:2] == log_key) == data.decode(
            errors="replace"
        )
        entry = manifest[log_key]
        assert (entry.n_chunks, entry.n_bytes, entry.crc32) == (
            len(chunks),
            len(data),
            zlib.crc32(data),
        )


def test_invalid_base64_chunks_are_quarantined(spark, hostile_dir, tmp_path):
    logs.log_reassembly(spark, hostile_dir, tmp_path)
    invalid = logs.log_chunk_offsets(spark, hostile_dir).filter("status = 'invalid'")
    key_cols = ["cluster_id", "stream", "seq"]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "quarantine")).select(key_cols),
        invalid.select(key_cols),
    )
