"""Tests that jobs write intermediate results to the shared folder and delete only their own folders."""

from pathlib import Path

import pytest

from hourlake.scratch import materialize, temporary_folder, create_scratch_folder


@pytest.fixture
def shared_folder(spark, tmp_path, monkeypatch):
    original_get = spark.conf.get
    overrides = {"spark.checkpoint.dir": str(tmp_path)}
    monkeypatch.setattr(
        spark.conf,
        "get",
        lambda key, *args: overrides.get(key) or original_get(key, *args),
    )
    return tmp_path


def test_materialize_writes_to_configured_checkpoint_dir(spark, shared_folder):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(str(shared_folder) in file for file in files)


def test_temporary_folder_cleanup_deletes_only_its_own_files(spark, shared_folder):
    materialized_df = materialize(spark.range(3), "numbers")
    with temporary_folder(spark, "numbers") as folder:
        Path(folder, "file").touch()
    assert not Path(folder).exists()
    assert materialized_df.count() == 3


def test_scratch_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(spark, "numbers")
