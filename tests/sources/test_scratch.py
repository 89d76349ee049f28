"""Tests for intermediate results stored in the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from lakesync import LakesyncError
from lakesync.sources.scratch import ScratchDirectory, materialize, get_checkpoint_dir
from lakesync.sources.storage import Folder


def test_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with ScratchDirectory(spark) as scratch:
        assert str(checkpoint_dir) in scratch.save(spark.range(3)).rows.inputFiles()[0]
    checkpoints_before = set(checkpoint_dir.glob("*/rdd-*"))
    materialized_df = materialize(spark.range(3))
    assert (
        len(set(checkpoint_dir.glob("*/rdd-*")) - checkpoints_before) == 1
        and materialized_df.count() == 3
    )


def test_context_manager_removes_only_its_own_directory(spark):
    materialized_df = materialize(spark.range(3))
    with ScratchDirectory(spark) as scratch:
        assert scratch.save(spark.range(5), total=F.sum("id")).measures == {"total": 10}
    assert scratch.location not in Folder(spark, get_checkpoint_dir(spark)).subfolders()
    assert materialized_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(LakesyncError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
