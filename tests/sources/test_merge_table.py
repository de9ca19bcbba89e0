import pytest
from pyspark.sql import functions as F

from isotick.sources import merge_table, storage
from isotick.sources.merge_table import MergeTable, list_obsolete_folders, read_merged
from tests.building import make_df
from tests.comparing import assert_same_rows

SCHEMA = "month int, name string, value int"
KEY = ["month", "name"]
INITIAL_ROWS = [(1, "a", 1), (1, "b", 1), (-2, "a", 1)]


def merge(table: MergeTable, rows: list[tuple]) -> None:
    def get_max_per_key(combined_df):
        return combined_df.groupBy(KEY).agg(F.max("value").alias("value"))

    table.merge(make_df(table.spark, rows, SCHEMA), KEY, get_max_per_key)


@pytest.fixture
def table(spark, tmp_path) -> MergeTable:
    table = MergeTable(spark, f"{tmp_path}/table", SCHEMA, F.col("month"))
    merge(table, INITIAL_ROWS)
    return table


def test_merge_rewrites_only_affected_partitions(spark, table):
    previous_snapshot = table.read()
    unaffected_files = table.read([-2]).inputFiles()
    merge(table, [(1, "a", 5), (3, "c", 0)])

    expected = [(1, "a", 5), (1, "b", 1), (-2, "a", 1), (3, "c", 0)]
    assert_same_rows(read_merged(spark, table.path), expected)
    assert table.read([-2]).inputFiles() == unaffected_files
    assert_same_rows(previous_snapshot, INITIAL_ROWS)
    (obsolete_folder,) = list_obsolete_folders(spark, table.path)
    assert "data-00000001-" in obsolete_folder and obsolete_folder.endswith("part=1")


def test_merge_interrupted_before_commit_leaves_table_unchanged(table, monkeypatch):
    def interrupt_commit(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(storage, "publish_note", interrupt_commit)
        merge(table, [(1, "a", 5)])
    assert_same_rows(table.read(), INITIAL_ROWS)

    merge(table, [(1, "a", 5)])
    assert_same_rows(table.read(), [(1, "a", 5), *INITIAL_ROWS[1:]])


def test_empty_merge_leaves_data_files_unchanged(table):
    files = set(table.read().inputFiles())
    merge(table, [])
    assert set(table.read().inputFiles()) == files


def test_append_compacts_fragmented_partition(spark, table, monkeypatch):
    monkeypatch.setattr(merge_table, "FOLDERS_PER_FOLD", 3)
    new_rows = [(1, "more", value) for value in range(4)]
    for row in new_rows:
        table.append(make_df(spark, [row], SCHEMA))
    assert_same_rows(table.read(), INITIAL_ROWS + new_rows)
    assert len(table.read([1]).inputFiles()) <= 3


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(merge_table, "FOLDERS_PER_FOLD", 2)
    table = MergeTable(
        spark, f"{tmp_path}/table", "id bigint, value bigint", newest_by=["value"]
    )
    table.append(spark.range(20_000).withColumn("value", F.col("id")))
    base_files = set(table.read().inputFiles())
    for value in (7, 9, 8, 2):
        table.append(make_df(spark, [(1, value), (100, value)], table.schema))
    assert base_files < set(table.read().inputFiles()) and list_obsolete_folders(
        spark, table.path
    )
    assert_same_rows(
        read_merged(spark, table.path).filter("id IN (1, 100)"), [(1, 9), (100, 100)]
    )


def test_table_tracks_last_committed_batch_id(spark, table):
    assert not table.has_batch(0)
    table.replace([1], make_df(spark, [], SCHEMA), batch_id=4)
    assert table.has_batch(4) and not table.has_batch(5)
    assert table.partitions() == [-2]


def test_version_cannot_be_published_twice(spark, tmp_path):
    storage.publish_note(spark, f"{tmp_path}/note", "first")
    with pytest.raises(FileExistsError):
        storage.publish_note(spark, f"{tmp_path}/note", "second")
    assert storage.read_metadata_file(spark, f"{tmp_path}/note") == "first"


def test_read_fails_on_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_merged(spark, f"{tmp_path}/nothing")
