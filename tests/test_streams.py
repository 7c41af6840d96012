"""Test that streaming results match batch results regardless of input order, batch boundaries or restarts."""

import base64
from datetime import datetime, timedelta

import pytest

from tests import hostile, plain
from tests.helpers import (
    Stopped,
    assert_same_rows,
    create_df,
    get_executed_plan,
    run_sql,
    settings,
    stop_before,
    read_table_rows,
    write_files,
)
from tillworks import cli
from tillworks.plans.sales import sql as sales_sql
from tillworks.sources.documents import mapping_scan
from tillworks.sources.folders import read_folder_stream
from tillworks.sources.tables import (
    FILES_SCHEMA,
    SCHEMAS,
    read_table,
    stream_table,
    table_path,
)
from tillworks.streaming import queries, sql
from tillworks.streaming.catalog import CatalogStream, DeployStream
from tillworks.streaming.log_files import (
    LogFileFollower,
    RolledLogs,
    follow_run_logs,
    tail_logs,
)
from tillworks.streaming.logs import LogFollower
from tillworks.streaming.runs import FailureAlerts, OutcomeStream, StatusBoard
from tillworks.streaming.sales import DailyCountsStream, DedupStream, ReportStream

NOON = datetime(2025, 1, 6, 12)
HOUR = timedelta(hours=1)

# (job class, static table, streamed tables, SQL for the expected final result)
JOBS = [
    (ReportStream, "clientes", ["ventas"], sales_sql.REPORT_ROWS),
    (DailyCountsStream, "clientes", ["ventas"], sales_sql.DAILY_COUNTS),
    (DedupStream, None, ["ventas"], sales_sql.DISTINCT_SALES),
    (StatusBoard, None, ["run_polls"], sql.LATEST_RUN_STATUS),
    (OutcomeStream, None, ["run_polls"], sql.FINAL_RUN_OUTCOMES),
    (FailureAlerts, "run_launches", ["run_polls", "run_outputs"], sql.FAILURE_ALERTS),
    (CatalogStream, None, ["listing_pages"], sql.CATALOG_WITH_PAGES),
    (DeployStream, "listing_pages", ["spec_files"], sql.DEPLOYED_SPECS),
]


def read_table_stream(spark, input_dir, table):
    if table.endswith("_files"):
        return read_folder_stream(spark, table_path(input_dir, table), max_files=1)
    return stream_table(spark, input_dir, table, max_files=1)


def delete_last_commit(state_dir):
    """Simulate a crash after a batch is written but before Spark commits it to the checkpoint."""
    commits_dir = state_dir / "checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink()


@pytest.mark.parametrize(
    ("job", "static", "streamed", "statement"),
    JOBS,
    ids=[case[0].__name__ for case in JOBS],
)
def test_stream_matches_batch_after_out_of_order_input_and_replay(
    spark, hostile_tables, hostile_dir, tmp_path, job, static, streamed, statement
):
    input_dir = tmp_path / "inbox"
    state_dir = tmp_path / "store"

    def restart_with_parts(*parts):
        for table in streamed:
            for part in parts:
                hostile.write_part(
                    hostile_tables[table][part::3], input_dir, table, part
                )
        stream_job = job(
            read_table(spark, hostile_dir, static) if static else spark, state_dir
        )
        return stream_job.catch_up(
            *[read_table_stream(spark, input_dir, table) for table in streamed]
        )

    restart_with_parts(0, 1)
    delete_last_commit(state_dir)
    assert_same_rows(restart_with_parts(2), run_sql(hostile_dir, statement).fetchall())
    if job is ReportStream:
        assert (state_dir / "logs/run.log").read_text() == run_sql(
            hostile_dir, sales_sql.SALES_RUN_LOG
        ).fetchall()[0][2]


def test_reassembles_lines_from_out_of_order_chunks(
    spark, hostile_dir, tmp_path, tiny_slices, monkeypatch
):
    chunks = read_table_rows(hostile_dir, "log_chunks")
    follower = LogFollower(spark, tmp_path / "store")
    stream = read_table_stream(spark, tmp_path, "log_chunks")
    assert follower.catch_up(stream).isEmpty()
    hostile.write_part(chunks[0::3], tmp_path, "log_chunks", 0)
    follower.catch_up(stream)
    hostile.write_part(chunks[1::3], tmp_path, "log_chunks", 1)
    with stop_before(monkeypatch, follower.cursors), pytest.raises(Stopped):
        follower.catch_up(stream, drain=False)
    hostile.write_part(chunks[2::3], tmp_path, "log_chunks", 2)
    restarted = LogFollower(spark, tmp_path / "store")
    assert_same_rows(
        restarted.catch_up(stream), [line[:4] for line in plain.log_lines(chunks)]
    )


def test_chunks_within_allowed_lateness_emit_each_line_once(spark, shop_dir, tmp_path):
    chunks = sorted(
        read_table_rows(shop_dir, "log_chunks"),
        key=lambda chunk: chunk["ts"] + chunk["seq"] % 24 * HOUR,
    )
    for part, start in enumerate(range(0, len(chunks), 600)):
        hostile.write_part(
            chunks[:20] + chunks[start : start + 600], tmp_path, "log_chunks", part
        )
        follower = LogFollower(spark, tmp_path / "store")
        assert not follower.catch_up(
            read_table_stream(spark, tmp_path, "log_chunks"), drain=False
        ).isEmpty()
    for _ in range(2):
        follower.catch_up(read_table_stream(spark, tmp_path, "log_chunks"))
    assert_same_rows(
        follower.lines.history().drop("version"),
        [line[:4] for line in plain.log_lines(chunks)],
    )
    assert "Exchange" not in get_executed_plan(follower.read())


def test_resumed_query_returns_partial_line_but_stores_it_once(spark, tmp_path):
    for seq, (data, lines) in enumerate(
        [(b"one\ntw", ["one", "tw"]), (b"o\nend", ["one", "two", "end"])]
    ):
        hostile.write_part(
            [("c", "stdout", seq, NOON, base64.b64encode(data).decode())],
            tmp_path,
            "log_chunks",
            seq,
        )
        result_df = queries.follow_logs(
            spark, tmp_path, tmp_path / "store", drain=seq == 1
        )
        assert_same_rows(result_df.select("line_no", "line"), enumerate(lines, 1))
    follower = LogFollower(spark, tmp_path / "store")
    assert_same_rows(
        follower.lines.history().select("line_no", "line"), enumerate(lines, 1)
    )
    assert follower.corrections.last_version() == -1


def test_resumed_queries_store_one_outcome_and_alert_for_late_termination(
    spark, tmp_path
):
    def make_poll(run_id, minutes, state):
        return (
            run_id,
            minutes,
            NOON + timedelta(minutes=minutes),
            {"life_cycle_state": state, "result_state": "FAILED"},
        )

    def resume(**options):
        outcomes = queries.run_outcomes_stream(
            spark, tmp_path, tmp_path / "outcomes", **options
        )
        alerts = queries.failure_alerts_stream(
            spark, tmp_path, tmp_path / "alerts", **options
        )
        return dict(outcomes.select("run_id", "outcome").collect()), dict(
            alerts.select("run_id", "excerpt").collect()
        )

    hostile.write_part([], tmp_path, "run_launches", 0)
    initial_polls = [
        make_poll(1, 0, "RUNNING"),
        make_poll(2, 0, "TERMINATED"),
        make_poll(3, 130, "RUNNING"),
    ]
    hostile.write_part(initial_polls, tmp_path, "run_polls", 0)
    assert resume() == ({1: "TIMEOUT", 2: "FAILED"}, {2: None})
    hostile.write_part([make_poll(1, 110, "TERMINATED")], tmp_path, "run_polls", 1)
    hostile.write_part([(2, "{}")], tmp_path, "run_outputs", 0)
    assert resume(drain=True) == ({1: "FAILED", 2: "FAILED"}, {1: None, 2: "{}"})
    for state_dir in ("outcomes", "alerts"):
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/{state_dir}/announced/*").select("run_id"),
            [(1,), (2,)],
        )


def test_deploy_stream_reads_hidden_and_empty_files(spark, tmp_path):
    job = DeployStream(
        create_df(spark, [], SCHEMAS["listing_pages"]), tmp_path / "store"
    )
    for bodies in (
        {"_base.json": '{"name": "a"}', "empty.json": ""},
        {"b.json": '{"name": "b"}'},
    ):
        folder = write_files(tmp_path / "specs", bodies)
        deployed_df = job.catch_up(
            read_folder_stream(spark, folder, side_pack=str(tmp_path / "side.parquet"))
        )
    assert_same_rows(deployed_df.select("name", "n_files"), [("a", 1), ("b", 1)])
    assert_same_rows(job.quarantine.read(), [("empty.json", "corrupt", "")])
    mapping_df = mapping_scan(spark, str(tmp_path / "store/mapping"))
    assert_same_rows(mapping_df.drop("file_name"), deployed_df.select("name", "job_id"))


def test_running_follower_buffers_partial_line(spark, tmp_path):
    follower = LogFollower(spark, tmp_path / "store", settle=timedelta(0))
    query = follower.follow(
        read_table_stream(spark, tmp_path, "log_chunks"), interval="100 milliseconds"
    )
    try:
        for seq, (data, lines) in enumerate(
            [(b"uno\r\na\xc3", ["uno"]), (b"\xb1o\n", ["uno", "año"])]
        ):
            chunk = "c", "stdout", seq, NOON, base64.b64encode(data).decode()
            hostile.write_part([chunk], tmp_path, "log_chunks", seq)
            query.processAllAvailable()
            assert [
                row.line for row in sorted(follower.lines.history().collect())
            ] == lines
    finally:
        query.stop()


def test_release_does_not_reread_completed_batches(spark, tmp_path):
    follower = LogFollower(spark, tmp_path / "store", settle=HOUR)
    stream = read_table_stream(spark, tmp_path, "log_chunks")
    for seq in range(3):
        chunk = (
            "c",
            "stdout",
            seq,
            NOON + 2 * seq * HOUR,
            base64.b64encode(b"%d\n" % seq).decode(),
        )
        hostile.write_part([chunk], tmp_path, "log_chunks", seq)
        if seq == 2:
            # Corrupt the first batch so that any attempt to reread it fails.
            for part in (tmp_path / "store/chunks").glob("0000000000-*/*.parquet"):
                part.write_bytes(b"damaged")
        follower.catch_up(stream, drain=seq == 2)
    assert_same_rows(
        follower.read().select("line_no", "line"), [(1, "0"), (2, "1"), (3, "2")]
    )


def test_late_chunk_lookup_pushes_down_bucket_filter(spark, hostile_dir, tmp_path):
    follower = LogFollower(spark, tmp_path)
    single_log_df = follower.catch_up(
        stream_table(spark, hostile_dir, "log_chunks")
    ).limit(1)
    release, _ = follower._last_two_releases()
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "EqualTo(bucket," in get_executed_plan(
            follower._released(release, single_log_df)
        )


def test_deploy_batch_does_not_reread_listing(spark, tmp_path):
    hostile.write_part(
        [{"page_no": 0, "jobs": [{"job_id": 7, "name": "a"}]}],
        tmp_path,
        "listing_pages",
        0,
    )
    job = DeployStream(read_table(spark, tmp_path, "listing_pages"), tmp_path / "store")
    batch_df = job.transform(
        create_df(spark, [("a.json", '{"name": "a"}')], FILES_SCHEMA)
    )
    # Corrupt the listing so that any attempt to reread it fails.
    (tmp_path / "listing_pages.parquet/0.parquet").write_bytes(b"damaged")
    job.on_batch(batch_df, 0)
    assert_same_rows(job.read(), [("a", 7, 7, "a.json", 1)])


def test_tail_command_drains_logs_on_timeout(spark, hostile_dir, tmp_path):
    assert (
        cli.main(
            [
                "tail",
                f"--data={hostile_dir}",
                f"--out={tmp_path}",
                "--seconds=1",
                "--drain",
            ]
        )
        == 0
    )
    expected = [
        line[:4] for line in plain.log_lines(read_table_rows(hostile_dir, "log_chunks"))
    ]
    assert_same_rows(LogFollower(spark, tmp_path).read(), expected)


def test_outcomes_are_emitted_once_and_inactive_runs_time_out(spark, tmp_path):
    def process_polls(part, *polls):
        rows = [
            (
                run_id,
                hours,
                NOON + hours * HOUR,
                {"life_cycle_state": state, "result_state": "SUCCESS"},
            )
            for run_id, hours, state in polls
        ]
        hostile.write_part(rows, tmp_path, "run_polls", part)
        job = OutcomeStream(spark, tmp_path / "store", settle=2 * HOUR)
        job.catch_up(read_table_stream(spark, tmp_path, "run_polls"), drain=False)
        return sorted(
            tuple(row)
            for row in job.announced.history().select("run_id", "outcome").collect()
        )

    assert (
        process_polls(0, (1, 0, "RUNNING"), (2, 0, "RUNNING"), (3, 3, "RUNNING")) == []
    )
    assert process_polls(1, (1, 1, "TERMINATED"), (3, 4, "RUNNING")) == [
        (1, "SUCCESS"),
        (2, "TIMEOUT"),
    ]
    assert process_polls(2, (1, 1, "TERMINATED"), (2, 9, "TERMINATED")) == [
        (1, "SUCCESS"),
        (2, "TIMEOUT"),
        (3, "TIMEOUT"),
    ]


def test_rotated_log_files_are_read_once_as_they_arrive(spark, tmp_path):
    def restart():
        return RolledLogs(spark, tmp_path / "store").catch_up(
            tail_logs(spark, str(tmp_path / "logs"))
        )

    assert restart().isEmpty()
    write_files(
        tmp_path / "logs/c1/driver", {"stdout": "a\na\r\n", "notes.txt": "not a log"}
    )
    restart()
    write_files(tmp_path / "logs/c 2/driver", {"stderr.1": "\n10%\r20%\rñ"})
    expected = [("c1", "stdout", "a")] * 2 + [
        ("c 2", "stderr", ""),
        ("c 2", "stderr", "10%\r20%\rñ"),
    ]
    assert_same_rows(restart(), expected)


def test_follow_run_logs_resolves_locations_from_polls(spark, tmp_path):
    custom_spec = {
        "new_cluster": {"cluster_log_conf": {"volumes": {"path": "/other//"}}}
    }
    poll = {"seq": 0, "ts": NOON, "cluster_instance": {"cluster_id": "c1"}}
    rows = [
        poll | {"run_id": 1},
        poll | {"run_id": 2},
        poll | {"run_id": 3, "cluster_spec": custom_spec},
    ]

    def resume(files, **options):
        for name, content in files.items():
            (tmp_path / "logs" / name).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / "logs" / name).write_bytes(content)
        polls_df = create_df(spark, rows, SCHEMAS["run_polls"])
        return follow_run_logs(
            polls_df, tmp_path / "logs", tmp_path / "store", "usual", **options
        ).drop("cluster_id")

    assert resume({}).isEmpty()
    partial_df = resume(
        {
            "usual%2F/c1/driver/stdout": b"1\r2\r\na\xc3",
            "usual%2F/unnamed/driver/stdout": b"x\n",
        }
    )
    assert_same_rows(
        partial_df, [("usual", "stdout", 1, "1\r2"), ("usual", "stdout", 2, "a\ufffd")]
    )
    final_df = resume(
        {
            "usual%2F/c1/driver/stdout.1": b"\xb1o\n",
            "%2Fother%2F/c1/driver/stderr": b"end",
        },
        drain=True,
    )
    default_location_rows = [
        ("usual", "stdout", 1, "1\r2"),
        ("usual", "stdout", 2, "año"),
    ]
    assert_same_rows(final_df, [*default_location_rows, ("/other", "stderr", 1, "end")])
    assert LogFileFollower(spark, tmp_path / "store").corrections.last_version() == -1
