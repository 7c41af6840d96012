"""Tests for session settings, scratch directories, broadcast size checks and parallel actions."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.helpers import settings
from tillworks import scratch, sizes
from tillworks.session import default_settings
from tillworks.sources.tables import read_tables


def test_scratch_tables_use_shared_dir_and_are_deleted_on_scope_exit(spark):
    with scratch.scratch_scope(spark):
        file = Path(
            scratch.materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert file.exists() and file.is_relative_to(
            scratch.shared_folder(spark).removeprefix("file:")
        )
    assert not file.exists()


def test_drop_materialized_only_accepts_scratch_tables(spark, shop_dir):
    table = scratch.materialize(spark.range(3))
    file = Path(table.inputFiles()[0].removeprefix("file://"))
    scratch.drop_materialized(table)
    assert not file.exists()
    with pytest.raises(KeyError):
        scratch.drop_materialized(*read_tables(spark, shop_dir, "ventas"))


def test_cluster_requires_checkpoint_dir():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(conf={}, sparkContext=mock_context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=mock_context
    )
    assert scratch.shared_folder(configured_session) == "hdfs:///shared"


def test_parallel_actions_share_scratch_scope_and_propagate_exceptions(spark):
    with scratch.scratch_scope(spark):
        (path,) = scratch.run_in_parallel(
            spark, lambda: scratch.new_scratch_path(spark, "a")
        )
        assert Path(path).parent == Path(scratch.new_scratch_path(spark, "b")).parent
    with pytest.raises(ZeroDivisionError):
        scratch.run_in_parallel(spark, spark.range(1).count, lambda: 1 / 0)


def test_default_settings_do_not_override_session_conf_and_are_unset_on_exit(spark):
    with settings(spark, {"shop.own": "mine"}):
        with default_settings(spark, {"shop.own": "default", "shop.other": "default"}):
            assert (spark.conf.get("shop.own"), spark.conf.get("shop.other")) == (
                "mine",
                "default",
            )
        assert (spark.conf.get("shop.own"), spark.conf.get("shop.other", None)) == (
            "mine",
            None,
        )


def test_will_be_broadcast_respects_auto_broadcast_threshold(spark):
    assert sizes.will_be_broadcast(spark.range(10)) and not sizes.will_be_broadcast(
        spark.range(10**9)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert not sizes.will_be_broadcast(spark.range(10))
