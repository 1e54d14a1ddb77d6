"""Tests for shared storage paths, scratch cleanup, atomic writes and bounded collects."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tonesieve.plans import text
from tonesieve.sources import storage
from tonesieve.sources.tables import collect_bounded


def test_shared_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path, second_path = (storage.new_shared_path(spark, "test") for _ in range(2))
    assert first_path != second_path
    assert first_path.startswith(spark.conf.get("spark.checkpoint.dir"))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[3,2,1024]"])
def test_cluster_without_shared_folder_raises(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_scratch_folder_is_deleted_on_failure_without_affecting_siblings(spark):
    sibling_path = storage.new_shared_path(spark, "test")
    storage.make_folder(spark, sibling_path)
    with pytest.raises(InterruptedError), storage.scratch_folder(
        spark, "test"
    ) as scratch_path:
        Path(scratch_path, "partial").write_text("x")
        raise InterruptedError
    assert not Path(scratch_path).exists() and Path(sibling_path).exists()


def test_atomic_json_write_does_not_overwrite_existing_file(spark, tmp_path):
    path = (tmp_path / "record.json").as_uri()
    storage.write_json_atomically(spark, path, {"attempt": 1})
    with pytest.raises(FileExistsError):
        storage.write_json_atomically(spark, path, {"attempt": 2})
    assert storage.read_json(spark, path) == {"attempt": 1}
    assert storage.list_names(spark, tmp_path.as_uri()) == ["record.json"]


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(5), 5, "numbers")) == 5
    with pytest.raises(ValueError, match="at most 5 numbers"):
        collect_bounded(spark.range(6), 5, "numbers")
