from pathlib import Path
from unittest.mock import Mock

import pytest

from rollbook.session import run_concurrently
from rollbook.sources.scratch import (
    Scratch,
    job_scratch,
    materialise,
    new_scratch_folder,
)


def session_without_shared_folder(master):
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.getLocalProperty.return_value = None
    session.sparkContext.master = master
    return session


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_folder(session_without_shared_folder("yarn"), "work")


def test_local_session_gets_scratch_folder_without_config_changes():
    session = session_without_shared_folder("local[2]")
    scratch_dir = Path(new_scratch_folder(session, "work"))
    assert scratch_dir.parent.is_dir()
    session.sparkContext.setCheckpointDir.assert_not_called()
    session.conf.set.assert_not_called()


def test_job_scratch_cleans_up_results_from_worker_threads(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_paths = set(checkpoint_dir.iterdir())
    with job_scratch(spark):
        (result_df,) = run_concurrently(
            spark, [lambda: materialise(spark.range(3), "result")]
        )
        assert result_df.count() == 3
    assert set(checkpoint_dir.iterdir()) == initial_paths
    assert Path(new_scratch_folder(spark, "later")).parent == checkpoint_dir


def test_scratch_context_removes_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_df = materialise(spark.range(3), "kept")
    initial_paths = set(checkpoint_dir.iterdir())
    with Scratch(spark, "work") as scratch:
        assert scratch.materialise(spark.range(5)).count() == 5
        assert len(set(checkpoint_dir.iterdir()) - initial_paths) == 1
    assert set(checkpoint_dir.iterdir()) == initial_paths
    assert existing_df.count() == 3


def test_run_concurrently_preserves_result_order_and_local_properties(spark):
    spark.sparkContext.setLocalProperty("purpose", "nightly")
    actions = [
        spark.range(4).count,
        lambda: spark.sparkContext.getLocalProperty("purpose"),
    ]
    assert run_concurrently(spark, actions) == [4, "nightly"]
