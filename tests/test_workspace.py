"""Test shared storage for intermediate results and protection against overwrites."""

from __future__ import annotations

from types import SimpleNamespace
from uuid import uuid4

import pytest

from tableferry import (
    FerryError,
    FolderTarget,
    FrameSource,
    Ledger,
    LoadError,
    Migration,
    Rule,
)
from tableferry.paths import SharedPath
from tableferry.workspace import save, get_shared_root, tidy, write_tables


def test_intermediate_results_are_saved_under_shared_root(spark):
    saved = save(spark.range(3))
    assert (str(saved.folder.parent), saved.n_rows) == (str(get_shared_root(spark)), 3)
    assert all(
        saved.folder.uri.partition(":")[2] in path for path in saved.rows.inputFiles()
    )


def test_tidy_removes_only_results_saved_in_its_scope(spark):
    before = save(spark.range(1))
    with tidy():
        within = save(spark.range(2))
        assert within.rows.count() == 2
    after = save(spark.range(3))
    assert [saved.folder.exists() for saved in (before, within, after)] == [
        True,
        False,
        True,
    ]


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(FerryError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=context))


def test_ledger_requires_shared_storage_on_cluster(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tableferry.workspace.is_local", lambda spark: False)
    assert Ledger(spark, tmp_path / "shared").open_stage([], {}).stage_id == 1
    assert not list((tmp_path / "shared").glob("_draft*"))
    # Simulate a driver-local path: /proc/self/cwd resolves differently in the other processes.
    monkeypatch.chdir(tmp_path)
    with pytest.raises(FerryError, match="not shared"):
        Ledger(spark, "/proc/self/cwd/private").open_stage([], {})


@pytest.fixture(params=["mounted", "through_hadoop"])
def folder(request, spark, tmp_path) -> SharedPath:
    """Return tmp_path as a local path or a ViewFS URI that simulates a distributed file system."""
    if request.param == "mounted":
        return SharedPath(spark, tmp_path)
    cluster = uuid4().hex
    mount_key = f"fs.viewfs.mounttable.{cluster}.link./shared"
    spark._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    return SharedPath(spark, f"viewfs://{cluster}/shared")


def test_create_text_does_not_overwrite_existing_file(folder, tmp_path):
    record_path = folder / "records" / "first"
    assert [record_path.create_text(text) for text in ("é", "other")] == [True, False]
    assert record_path.read_text() == "é"
    assert not list((tmp_path / "records").glob("*draft*"))


def test_load_works_on_local_and_hadoop_file_systems(spark, folder):
    target = FolderTarget(spark, folder / "new table", "id int").create()
    tables = {"old": FrameSource(spark.range(5))}, {"new": target}
    migration = Migration(Ledger(spark, folder / "ledger"), *tables)
    migration.load([Rule("old", "new", key="id", shards=2)])
    assert target.read().count() == migration.report().first().rows_done == 4


def test_write_tables_does_not_overwrite_existing_directory(spark, tmp_path):
    (tmp_path / "output").mkdir()
    (tmp_path / "output" / "precious.txt").write_text("keep")
    with pytest.raises(LoadError):
        write_tables(
            {"numbers": spark.range(3)}, SharedPath(spark, tmp_path / "output")
        )
    assert [path.name for path in (tmp_path / "output").iterdir()] == ["precious.txt"]
