from types import SimpleNamespace

import pytest

from matchform.session import map_concurrently
from matchform.sources import folders
from matchform.sources.scratch import (
    IterationCheckpoint,
    scratch_scope,
    get_checkpoint_folder,
    stage,
    stage_result,
)


def test_stage_writes_to_checkpoint_folder(spark):
    staged_df = stage(spark.range(5))

    assert staged_df.count() == 5
    assert all(
        get_checkpoint_folder(spark).removeprefix("file:") in f
        for f in staged_df.inputFiles()
    )


def test_scratch_scope_deletes_only_files_staged_within_it(spark):
    unscoped_df = stage(spark.range(5))

    with scratch_scope(spark):
        scoped_files = map_concurrently(
            spark, lambda n: stage(spark.range(n)).inputFiles()[0], [1, 2]
        )
        assert all(folders.exists(spark, file) for file in scoped_files)

    assert not any(folders.exists(spark, file) for file in scoped_files)
    assert unscoped_df.count() == 5


def test_cluster_requires_configured_checkpoint_folder():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_superseded_checkpoints_and_intermediate_files_are_deleted(spark):
    checkpoint_files = []

    def run_iterations():
        checkpoint = IterationCheckpoint(spark.range(5))
        for _ in range(2):
            checkpoint_files.append(checkpoint.rows.inputFiles()[0])
            checkpoint.advance(checkpoint.rows.selectExpr("id + 1 AS id"))
            assert not folders.exists(spark, checkpoint_files[-1])
        checkpoint_files.append(checkpoint.rows.inputFiles()[0])
        return checkpoint.rows

    result_df = stage_result(spark, run_iterations)

    assert not folders.exists(spark, checkpoint_files[-1])
    assert sorted(row.id for row in result_df.collect()) == [2, 3, 4, 5, 6]
