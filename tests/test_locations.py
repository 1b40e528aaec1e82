from types import SimpleNamespace

import pytest

from martwright.locations import Location, new_scratch_folder, scratch_folder
from martwright.tables.journal import Journal


def test_scratch_folder_is_under_shared_checkpoint_dir(spark):
    folder = new_scratch_folder(spark)
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert folder.path.startswith(checkpoint_dir.rstrip("/") + "/")


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_folder(cluster_session)


def test_scratch_folder_is_removed_on_error_without_affecting_siblings(spark):
    sibling = new_scratch_folder(spark).make_folder()
    with pytest.raises(ZeroDivisionError), scratch_folder(spark) as scratch:
        assert scratch.keep(spark.range(3)).count() / 0
    assert not scratch.exists()
    assert sibling.exists()


def test_user_supplied_path_cannot_be_removed_or_overwritten(spark, tmp_path):
    folder = Location(spark, tmp_path)
    existing_file = (folder / "taken").create("first")
    assert not hasattr(existing_file, "remove")
    with pytest.raises(FileExistsError):
        folder.unique_child().create("second").move_to(existing_file)
    assert existing_file.read_text() == "first"


def test_journal_rejects_entry_based_on_stale_version(spark, tmp_path):
    first_writer = Journal(Location(spark, tmp_path))
    second_writer = Journal(Location(spark, tmp_path))
    assert second_writer.latest() is None
    first_writer.add({"by": "first"}, after=0)
    with pytest.raises(FileExistsError):
        second_writer.add({"by": "second"}, after=0)
    assert second_writer.latest() == {"by": "first"}


def test_reopened_journal_finds_latest_entry(spark, tmp_path):
    writer = Journal(Location(spark, tmp_path))
    for number in range(1, 40):
        writer.add({"number": number})
        assert Journal(writer.folder).latest() == {"number": number}
