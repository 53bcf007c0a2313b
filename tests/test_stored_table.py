from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.errors import SparkRuntimeException

from pagemill.scratch import (
    CHECKPOINT_SETTING,
    IterationState,
    frees_scratch,
    materialize,
    new_scratch_path,
)
from pagemill.sources import stored_table
from pagemill.sources.filesystem import exists
from pagemill.sources.stored_table import KeyedTable, StoredTable
from tests.support import assert_rows, frame

SCHEMA = "key int, value string"


def test_failed_overwrite_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA)
    assert_rows(table.read(), [])
    table.append(frame(spark, [(1, "a")], SCHEMA))
    table.overwrite(table.read().selectExpr("key + 1 AS key", "value"))
    with pytest.raises(SparkRuntimeException):
        table.overwrite(table.read().selectExpr("key", "raise_error('stop') AS value"))
    assert_rows(table.read(), [(2, "a")])


def test_retried_batch_replaces_previous_attempt(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA)
    for batch_id, value in [(0, "a"), (1, "first attempt"), (1, "b")]:
        table.for_batch(batch_id).append(frame(spark, [(batch_id, value)], SCHEMA))
    assert_rows(table.read(), [(0, "a"), (1, "b")])
    assert_rows(table.for_batch(1).read(), [(0, "a")])


def test_upserts_are_compacted_periodically(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_table, "MAX_PARTS", 2)
    table = KeyedTable.at(spark, str(tmp_path), SCHEMA, ["key"])
    for step in range(5):
        table.upsert(frame(spark, [(-1, "zyxwv"[step]), (step, "once")], SCHEMA))
        assert table.changes.n_parts() <= 2
    assert_rows(table.read(), [(-1, "v"), *((step, "once") for step in range(5))])


def test_small_appends_do_not_rewrite_large_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_table, "MAX_PARTS", 3)
    table = StoredTable(spark, str(tmp_path), "id bigint")
    initial_files = set(table.append(spark.range(6, 100_000)).inputFiles())
    for step in range(6):
        table.append(spark.range(step, step + 1))
        assert table.n_parts() <= 3 and initial_files <= set(table.read().inputFiles())
    assert_rows(
        table.read().selectExpr("count(*)", "count(DISTINCT id)"), [(100_000, 100_000)]
    )


def test_intermediate_results_are_written_to_shared_scratch_dir(spark):
    scratch_dir = (
        new_scratch_path(spark, "any").rpartition("/")[0].removeprefix("file:")
    )
    assert scratch_dir.endswith(spark.conf.get(CHECKPOINT_SETTING, ""))
    assert all(
        scratch_dir in path for path in materialize(spark.range(3), "test").inputFiles()
    )

    state, df = IterationState("test"), spark.range(3)
    for _ in range(3):
        df, _ = state.save(df.selectExpr("2 * id AS id"))
    assert_rows(df, [(0,), (8,), (16,)])


def test_job_cleans_up_unused_intermediate_results(spark):
    scratch_dirs = {}

    def materialize_and_track(df, name):
        df = materialize(df, name)
        scratch_dirs[name] = Path(urlsplit(df.inputFiles()[0]).path).parent
        return df

    def get_remaining_names():
        return {name for name, path in scratch_dirs.items() if path.exists()}

    @frees_scratch
    def inner_job(df):
        return materialize_and_track(
            materialize_and_track(df, "step"), "result"
        ).filter("id > 0")

    @frees_scratch
    def outer_job(df):
        result_df = inner_job(df)
        assert get_remaining_names() == {"input", "result"}
        return result_df.count()

    assert outer_job(materialize_and_track(spark.range(3), "input")) == 2
    assert get_remaining_names() == {"input"}


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_scratch_path(SimpleNamespace(sparkContext=spark_context, conf={}), "any")


def test_failed_job_cleans_up_only_its_own_intermediate_results(spark):
    input_df = materialize(spark.range(3), "given")
    scratch_files = []

    @frees_scratch
    def failing_job():
        scratch_files.extend(materialize(input_df, "own").inputFiles())
        raise ConnectionError

    with pytest.raises(ConnectionError):
        failing_job()
    assert scratch_files and not any(map(exists, scratch_files))
    assert_rows(input_df, [(0,), (1,), (2,)])
