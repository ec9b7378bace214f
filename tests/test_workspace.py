"""Scratch data is written to shared storage and cleaned up after use."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from shelflens import workspace
from shelflens.streaming import runner
from shelflens.streaming.submissions import EarlyReviews


@pytest.fixture
def shared(spark):
    return Path(spark.conf.get(workspace.CHECKPOINT_DIR))


def _first_input_file(df):
    return Path(df.inputFiles()[0].removeprefix("file://"))


def test_temporary_scratch_removes_only_files_created_in_its_context(spark, shared):
    (shared / "not-ours").write_text("keep")
    existing_file = _first_input_file(workspace.materialize(spark.range(1)))
    with workspace.temporary_scratch(spark):
        temp_file = _first_input_file(workspace.materialize(spark.range(1)))
    assert existing_file.is_relative_to(shared) and temp_file.is_relative_to(shared)
    assert [
        path.exists() for path in (shared / "not-ours", existing_file, temp_file)
    ] == [True, True, False]


def test_materialize_and_clean_up_removes_intermediate_files(spark):
    intermediate_dfs = []

    def build():
        intermediate_dfs.append(workspace.materialize(spark.range(4)))
        return intermediate_dfs[0].filter("id > 1")

    assert workspace.materialize_and_clean_up(spark, build).count() == 2
    assert not _first_input_file(intermediate_dfs[0]).exists()


def test_iteration_keeps_only_its_latest_state(spark):
    state = workspace.IterationState()
    first_df, _ = state.advance(spark.range(4), F.count("*"))
    second_df, total = state.advance(first_df.filter("id > 1"), F.sum("id"))
    assert (
        total,
        _first_input_file(first_df).exists(),
        _first_input_file(second_df).exists(),
    ) == (5, False, True)


def test_stream_job_cleans_up_scratch_files(store, shared, awkward_dir):
    paths_before = set(shared.glob("*/*"))
    runner.run_stream_job(EarlyReviews, store, awkward_dir)
    assert set(shared.glob("*/*")) == paths_before


def test_cluster_requires_configured_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_DIR):
        workspace.get_shared_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context)
        )
