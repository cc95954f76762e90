"""Tests for scratch data location and cleanup."""

from unittest.mock import Mock

import pytest

from isotherm.filesystem import Location
from isotherm.workspace import (
    materialise,
    create_scratch_folder,
    scratch_scope,
    get_shared_folder,
)


def test_materialise_writes_to_checkpoint_dir(spark):
    df = materialise(spark.range(5))
    checkpoint_dir = Location.of(spark, spark.conf.get("spark.checkpoint.dir"))
    assert df.count() == 5 and all(map(checkpoint_dir.contains, df.inputFiles()))


def test_scratch_scope_removes_only_folders_created_inside_it(spark):
    before = create_scratch_folder(spark, "before")
    with scratch_scope():
        inside = create_scratch_folder(spark, "inside")
    after = create_scratch_folder(spark, "after")
    assert (before.exists(), inside.exists(), after.exists()) == (True, False, True)


def test_cluster_session_requires_checkpoint_dir():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)
