"""Tests for distributed log file discovery and exactly-once ingestion across restarts. All logs are synthetic."""

import uuid
from contextlib import contextmanager
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import Stopped, assert_same_rows, create_df, write_files
from tillworks.sources.tables import SCHEMAS
from tillworks.sources.trees import ANY_FOLDER, stream_lines
from tillworks.sources.versioned import VersionedTable
from tillworks.streaming.log_files import RolledLogs, follow_run_logs, tail_logs

BASE = "usual%2F"
N_CLUSTERS = 300


def at_run_locations(spark, logs, store):
    poll = {"seq": 0, "ts": datetime(2025, 1, 6)}
    polls = [
        poll | {"run_id": n, "cluster_instance": {"cluster_id": f"c{n}"}}
        for n in range(N_CLUSTERS)
    ]
    lines = follow_run_logs(
        create_df(spark, polls, SCHEMAS["run_polls"]), logs, store, "usual", drain=True
    )
    return lines.select("cluster_id", "line")


def under_one_base(spark, logs, store):
    return (
        RolledLogs(spark, store)
        .catch_up(tail_logs(spark, f"{logs}/{BASE}"))
        .select("cluster_id", "line")
    )


@pytest.fixture(params=[at_run_locations, under_one_base])
def follow(request):
    return request.param


def write_logs(log_dir, cluster_ids):
    for n in cluster_ids:
        write_files(
            log_dir / BASE / f"c{n}" / "driver",
            {"stdout": f"line {n}\n", "stdout.bak": "not a log"},
        )
    return [(f"c{n}", f"line {n}") for n in cluster_ids]


@contextmanager
def stage_sizes(spark):
    """Record the task count of every stage started within the block, from any thread."""
    sc, task_counts = spark.sparkContext, []
    tracker = sc.statusTracker()

    def run_marker_job():
        job_group = uuid.uuid4().hex
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        spark.range(1).collect()
        sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return max(tracker.getJobIdsForGroup(job_group))

    first_job_id = run_marker_job()
    yield task_counts
    stage_ids = [
        stage
        for job in range(first_job_id, run_marker_job())
        for stage in tracker.getJobInfo(job).stageIds
    ]
    task_counts += [
        info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info
    ]


def test_many_log_files_do_not_launch_one_task_per_file(spark, tmp_path, follow):
    expected = write_logs(tmp_path / "logs", range(N_CLUSTERS))
    with stage_sizes(spark) as task_counts:
        lines = follow(spark, tmp_path / "logs", tmp_path / "store")
    assert_same_rows(lines, expected)
    assert max(task_counts) < N_CLUSTERS


def test_batch_replay_is_idempotent(spark, tmp_path, monkeypatch):
    original_on_batch = RolledLogs.on_batch

    def fail_after_batch(stream, batch_df, batch_id):
        original_on_batch(stream, batch_df, batch_id)
        raise Stopped

    expected = write_logs(tmp_path / "logs", [0])
    for _ in range(2):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            patch.setattr(RolledLogs, "on_batch", fail_after_batch)
            under_one_base(spark, tmp_path / "logs", tmp_path / "store")
    assert_same_rows(
        under_one_base(spark, tmp_path / "logs", tmp_path / "store"), expected
    )


@pytest.mark.parametrize("is_stored", [False, True])
def test_log_added_before_replay_is_ingested_exactly_once(
    spark, tmp_path, monkeypatch, follow, is_stored
):
    original_append = VersionedTable.append

    def failing_append(table, rows, version=None):
        if is_stored:
            original_append(table, rows, version)
        raise Stopped

    expected = write_logs(tmp_path / "logs", [0])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        patch.setattr(VersionedTable, "append", failing_append)
        follow(spark, tmp_path / "logs", tmp_path / "store")
    expected += write_logs(tmp_path / "logs", [1])
    assert_same_rows(follow(spark, tmp_path / "logs", tmp_path / "store"), expected)


def test_reads_logs_from_hadoop_only_filesystem(spark, tmp_path, follow):
    expected = write_logs(tmp_path / "logs", [0, 1])
    mount = f"store{uuid.uuid4().hex}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount}.link./data", tmp_path.as_uri()
    )
    assert_same_rows(
        follow(spark, f"viewfs://{mount}/data/logs", tmp_path / "store"), expected
    )


@pytest.mark.parametrize("piece_bytes", [1, 4])
def test_chunked_read_matches_spark_text_reader(spark, tmp_path, piece_bytes):
    # The invalid UTF-8 is synthetic test data.
    contents = [
        b"\xef\xbb\xbfa\n\na\r\na\xc3\xb1o largo\n\xef\xbb\xbf\xc3\n\xff\rend",
        b"abc\nabc\n",
        b"\n",
        b"",
    ]
    (tmp_path / "tree/a").mkdir(parents=True)
    for n, content in enumerate(contents):
        (tmp_path / f"tree/a/{n}").write_bytes(content)
    lines = stream_lines(spark, tmp_path / "tree", [ANY_FOLDER], "[0-9]", piece_bytes)
    writer = lines.writeStream.trigger(availableNow=True).option(
        "checkpointLocation", str(tmp_path / "checkpoint")
    )
    writer.start(str(tmp_path / "lines")).awaitTermination()
    expected = spark.read.text(str(tmp_path / "tree/a"), lineSep="\n").selectExpr(
        "make_valid_utf8(value)"
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "lines")).select("line"), expected
    )


def test_duplicate_line_in_later_file_is_kept_and_idle_run_writes_nothing(
    spark, tmp_path
):
    for files in ({"stdout": "again\n"}, {}, {"stdout.1": "again\n"}):
        write_files(tmp_path / "logs" / BASE / "c0/driver", files)
        lines = under_one_base(spark, tmp_path / "logs", tmp_path / "store")
    assert_same_rows(lines, [("c0", "again")] * 2)
    assert len(list((tmp_path / "store/lines").iterdir())) == 2
