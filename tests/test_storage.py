from types import SimpleNamespace

import pytest

from tests.support import to_sorted_tuples
from wardflow.errors import MissingTableError
from wardflow.sources.storage import (
    Location,
    ScratchSpace,
    materialize,
    store,
    new_scratch_dir,
)
from wardflow.sources.versions import Table, VersionedOutput


def test_replace_overwrites_existing_rows(spark, root):
    table = Table(root, "id bigint")
    table.replace(spark.range(3))
    table.replace(table.read().filter("id > 1"))
    assert to_sorted_tuples(table.read()) == [(2,)]


def test_uncommitted_write_is_not_visible(spark, root):
    table = Table(root, "id bigint")
    table.replace(spark.range(1))
    with pytest.raises(RuntimeError), VersionedOutput(root).commit() as version_dir:
        version_dir.write(spark.range(5))
        raise RuntimeError("stopped")
    assert to_sorted_tuples(table.read()) == [(0,)]
    assert table.replace(spark.range(2)).count() == 2


def test_recommitting_a_version_keeps_the_first_commit(root):
    versions = VersionedOutput(root)
    for attempt in ("first", "second"):
        with versions.commit(7) as version_dir:
            (version_dir / "note").write_note(attempt)
    assert (versions.last_number(), len(versions.all())) == (7, 1)
    assert (versions.latest() / "note").read_note() == "first"


def test_versions_sort_numerically_past_999(root):
    versions = VersionedOutput(root)
    for number in (999, None, None):
        with versions.commit(number):
            pass
    assert versions.all() == [versions.get(number) for number in (999, 1000, 1001)]
    assert versions.latest() == versions.get(1001) and versions.get(-1) is None


def test_read_before_first_commit_raises(root):
    with pytest.raises(MissingTableError):
        Table(root, "id bigint").read()


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_empty_tables_round_trip(spark, root, file_format):
    assert Table(root, "id bigint", file_format).replace(spark.range(0)).count() == 0


def test_scratch_space_uses_configured_checkpoint_dir(spark):
    first = new_scratch_dir(spark, "x")
    second = new_scratch_dir(spark, "x")
    assert first != second
    assert (spark.conf.get("spark.checkpoint.dir", None) or "wardflow-") in first.path
    assert materialize(spark.range(4)).count() == 4


def test_scratch_space_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_dir(SimpleNamespace(sparkContext=context, conf={}), "x")


def test_scratch_tables_are_deleted_on_replace_and_exit_but_stored_tables_persist(
    spark,
):
    def exists(path):
        return Location(spark, path).is_file()

    with ScratchSpace(spark, "test") as scratch:
        first = scratch.store(spark.range(3), "rows")
        first_files = first.inputFiles()
        second = scratch.store(first.filter("id > 0"), "rows")
        assert not any(map(exists, first_files)) and all(
            map(exists, second.inputFiles())
        )
        stored = store(second, "test")
    assert not any(map(exists, second.inputFiles()))
    assert to_sorted_tuples(stored) == [(1,), (2,)]
