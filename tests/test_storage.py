"""Tests for batch tables, versioned tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.rows import make_event, create_df, collect_sorted_tuples
from zonepulse import workspace
from zonepulse.schemas import LONG, STRING, build_schema
from zonepulse.sources.batch_tables import BatchLog, KeyedTable
from zonepulse.sources.event_log import EventLog
from zonepulse.sources.versioned_tables import ReplaceableTable, RunTable

SCHEMA = build_schema(run_id=LONG, text=STRING)


def create_text_df(spark, *rows):
    return create_df(spark, SCHEMA, [dict(zip(SCHEMA.names, row)) for row in rows])


def test_append_is_idempotent_and_skips_empty_batches(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), SCHEMA)
    assert log.append(create_text_df(spark, (1, "first")), 0)
    assert log.append(create_text_df(spark, (1, "replayed")), 0)
    assert not log.append(create_text_df(spark), 1)
    assert collect_sorted_tuples(log.read()) == [(1, "first", 0)]
    assert log.batch_ids() == [0]


def test_compaction_preserves_keyed_table_contents(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["run_id"], compact_after=2)
    for batch_id, rows in enumerate(
        [[(1, "a"), (2, "b"), (3, "c")], [(1, None)], [(2, "d")]]
    ):
        table.upsert(create_text_df(spark, *rows), batch_id)
    assert table.batch_ids() == [1, 2]
    assert collect_sorted_tuples(table.read()) == [(1, None), (2, "d"), (3, "c")]
    assert collect_sorted_tuples(table.read(before=1)) == [(1, "a"), (2, "b"), (3, "c")]


def test_failed_replace_preserves_previous_version(spark, tmp_path):
    table = ReplaceableTable(spark, str(tmp_path), SCHEMA)
    table.replace(create_text_df(spark, (1, "kept")))
    with pytest.raises(SparkRuntimeException):
        table.replace(
            spark.range(1).withColumn("text", F.raise_error(F.col("id").cast("string")))
        )
    assert collect_sorted_tuples(table.read()) == [(1, "kept")]
    table.replace(create_text_df(spark))
    assert collect_sorted_tuples(table.read()) == []


def test_replaces_only_input_runs_without_deleting_files(either_spark, tmp_path):
    table = RunTable(either_spark, str(tmp_path), SCHEMA)
    table.replace(create_text_df(either_spark, *[(1, "old")] * 20, (2, "other")))
    initial_files = set(tmp_path.rglob("*"))
    table.replace(create_text_df(either_spark, (1, "new")))
    assert collect_sorted_tuples(table.read()) == [(1, "new"), (2, "other")]
    assert initial_files < set(tmp_path.rglob("*"))


def test_reset_clears_only_prior_events_of_one_run(spark, tmp_path):
    log = EventLog(spark, str(tmp_path))
    log.append(
        create_df(
            spark,
            "metric_events",
            [make_event(3), make_event(2, run_id=2), make_event(1, run_id=2)],
        ),
        0,
    )
    log.reset(run_id=1)
    log.append(create_df(spark, "metric_events", [make_event(4)]), 1)
    assert [row.seq for row in log.scan().collect()] == [1, 2, 4]
    assert [row.seq for row in log.scan(run_id=1).collect()] == [4]


def test_scratch_tables_use_shared_dir_and_are_deleted_on_scope_exit(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(workspace.CHECKPOINT_SETTING, str(tmp_path))

    def create_scratch_file() -> Path:
        return Path(
            urlparse(
                workspace.materialize(session.range(1), "numbers").inputFiles()[0]
            ).path
        )

    unscoped_file = create_scratch_file()
    with workspace.scratch_scope(session):
        scoped_file = create_scratch_file()
    assert unscoped_file.is_relative_to(tmp_path) and scoped_file.is_relative_to(
        tmp_path
    )
    assert unscoped_file.exists() and not scoped_file.exists()


def test_cluster_requires_checkpoint_dir():
    empty_conf = SimpleNamespace(get=lambda name, default: default)
    cluster_session = SimpleNamespace(
        conf=empty_conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_root(cluster_session)
