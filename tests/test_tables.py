"""Tests for stored tables and shared temporary storage."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from quayside.operators.frames import create_small_df
from quayside.sources.files import ManagedFolder, StoragePath
from quayside.sources.scratch import get_checkpoint_dir, temporary_folder
from quayside.sources.tables import MissingTableError, StoredTable
from tests.support import collect_sorted_rows


@pytest.fixture
def path(spark, tmp_path):
    return StoragePath(spark, tmp_path / "odd name [1]")


def frame(spark, *rows):
    return create_small_df(spark, rows, "k string, v int")


def test_reading_missing_table_raises_error(path):
    with pytest.raises(MissingTableError):
        StoredTable(path).read()


def test_failed_write_leaves_table_unchanged(spark, path):
    table = StoredTable(path)
    table.replace(frame(spark, ("a", 1)))
    failing_df = spark.range(8).selectExpr(
        "'b' AS k", "if(id = 7, raise_error('disk full'), 2) AS v"
    )
    with pytest.raises(PySparkException, match="disk full"):
        table.replace(failing_df)
    assert collect_sorted_rows(StoredTable(path).read()) == [("a", 1)]

    table.replace(table.read().selectExpr("k", "v + 1 AS v"))
    assert collect_sorted_rows(StoredTable(path).read()) == [("a", 2)]


def test_merge_upserts_by_key_without_affecting_existing_readers(spark, path):
    table = StoredTable(path)
    first_version_df = table.merge(frame(spark, ("a", 1), ("b", 1), (None, 1)), ["k"])
    for value in (2, 3, 4):
        table.merge(frame(spark, ("a", value), ("c", value), (None, value)), ["k"])
    assert collect_sorted_rows(StoredTable(path).read()) == [
        ("a", 4),
        ("b", 1),
        ("c", 4),
        (None, 4),
    ]
    assert collect_sorted_rows(first_version_df) == [("a", 1), ("b", 1), (None, 1)]
    assert path.names() == [f"v00000000{version}-rows" for version in (1, 2, 3, 4)]


def test_directory_listing_handles_special_characters(path):
    assert path.names() == []
    path.make_folder()
    assert path.names() == []
    names = [",", "a b", "a,b}", "{%20"]
    for name in names:
        (path / name).make_folder()
    assert path.names() == names


def test_managed_folder_rejects_existing_folder(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ManagedFolder(StoragePath(spark, tmp_path.parent), tmp_path.name)


def test_temporary_folder_is_created_under_checkpoint_root_and_deleted_on_exit(spark):
    with temporary_folder(spark) as folder:
        assert folder.exists()
        assert folder.absolute().startswith(
            get_checkpoint_dir(spark).absolute().rpartition("/")[0]
        )
    assert not folder.exists()


def test_cluster_requires_configured_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
