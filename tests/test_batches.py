"""Tests for batch tables: per-partition compaction, and cleanup limited to the current application's folders."""

from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from flatledger.sources.batches import MOST_FOLDERS, AppendTable, ReplaceTable
from flatledger.sources.inputs import read_table
from flatledger.sources.paths import remove_owned_folder
from flatledger.sources.stores import PageStore, change_log_table
from flatledger.streaming.snapshots import diff_stream
from tests.support.stops import as_a_later_application, stopped_at
from tests.support.tables import (
    assert_same_rows,
    list_data_files,
    query,
    read_rows,
    week,
    write_rows,
)

DAYS = ["a", "b/=%", "c"]


def make_replace_table(spark, folder):
    return ReplaceTable(
        spark,
        str(folder),
        "day string, key int, value int",
        ["day", "key"],
        ["value"],
        ["day"],
    )


def make_df(spark, rows):
    values = ", ".join(map(repr, rows))
    return spark.sql(f"values {values}").toDF("day", "key", "value").coalesce(1)


def content(table):
    return sorted(map(tuple, table.read().collect()), key=str)


def n_bytes(folder):
    return sum(path.stat().st_size for path in list_data_files(folder))


def test_random_upserts_and_deletes_match_dict_within_twice_compacted_size(
    spark, tmp_path
):
    table = make_replace_table(spark, tmp_path)
    expected = {("old", 0): 0}
    rng = Random(3)
    table.append(make_df(spark, [("old", 0, 0)]))
    untouched_files = list_data_files(tmp_path)
    for step in range(1, 31):
        key = rng.choice(DAYS), rng.randrange(3)
        if step % 5:
            assert table.update(*[make_df(spark, [(*key, step)])] * 2).collect() == [
                (*key, step)
            ]
            expected[key] = step
        else:
            table.remove(make_df(spark, [(*key, 0)]))
            expected.pop(key, None)
            assert content(table.tidy()) == sorted(
                ((*row_key, value) for row_key, value in expected.items()), key=str
            )
        assert len(table.batches()) <= MOST_FOLDERS
    bytes_before_compaction = n_bytes(tmp_path)
    assert table.compact().free() == [] and bytes_before_compaction <= 2 * n_bytes(
        tmp_path
    )
    assert set(untouched_files) < set(list_data_files(tmp_path))
    assert sorted(path.parent for path in list_data_files(tmp_path)) == sorted(
        map(Path, table.folders())
    )
    assert sum(
        pq.read_metadata(path).num_rows for path in list_data_files(tmp_path)
    ) == len(expected)


def test_compaction_rewrites_partition_with_only_deletes(spark, tmp_path):
    table = make_replace_table(spark, tmp_path)
    table.append(make_df(spark, [(day, key, 0) for day in DAYS for key in (1, 2)]))
    table.remove(make_df(spark, [(DAYS[1], 1, 0), ("c", 1, 0), ("c", 2, 0)]))
    table.compact().free()
    assert content(table) == [("a", 1, 0), ("a", 2, 0), (DAYS[1], 2, 0)]
    assert [path.parent.parent.name for path in list_data_files(tmp_path)] == [
        "batch=0",
        "batch=1",
    ]


def test_interrupted_writes_leave_table_unchanged(spark, tmp_path):
    table = make_replace_table(spark, tmp_path / "t")
    rows = [("a", 1, 0), ("a", 2, 0)]
    table.append(make_df(spark, rows))
    with stopped_at("t"):
        table.remove(make_df(spark, rows))
    table.append(make_df(spark, [("a", 3, 0)]))
    for after_writing in (False, True):
        with stopped_at("t/_compacted", after_writing=after_writing):
            table.compact()
        assert table.free() == [] and content(table) == [*rows, ("a", 3, 0)]
    table.compact().free()
    assert (
        content(table) == [*rows, ("a", 3, 0)] and len(list_data_files(tmp_path)) == 1
    )
    with pytest.raises(ValueError, match="compacted beyond"):
        table.read(before=1)


def test_cleanup_lists_but_does_not_delete_folders_of_earlier_application(
    spark, tmp_path
):
    table = AppendTable(spark, str(tmp_path), "day string, key int, value int")
    table.append(make_df(spark, [("a", 1, 0)]))
    earlier_files = list_data_files(tmp_path)
    with as_a_later_application():
        table.append(make_df(spark, [("a", 2, 0)]))
        assert table.compact().free() == [f"file:{tmp_path}/batch=0"]
        assert not remove_owned_folder(
            spark, str(tmp_path)
        ) and not remove_owned_folder(spark, f"{tmp_path}/batch=1/../batch=0")
    assert (tmp_path / "_superseded.txt").read_text() == f"file:{tmp_path}/batch=0\n"
    assert earlier_files[0].exists() and not (tmp_path / "batch=1").exists()
    assert content(table) == [("a", 1, 0), ("a", 2, 0)]


def test_replayed_micro_batch_can_read_earlier_batches(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "day string, key int, value int")
    for batch_id in range(MOST_FOLDERS + 1):
        table.tidy(before=batch_id).append(
            make_df(spark, [("a", batch_id, 0)]), batch_id
        )
    assert (
        table.tidy(before=MOST_FOLDERS).read(before=MOST_FOLDERS).count()
        == MOST_FOLDERS
    )
    assert table.tidy(before=MOST_FOLDERS + 1).batches() == [MOST_FOLDERS]


def test_page_store_folder_count_is_bounded(spark, awkward, tmp_path, monkeypatch):
    monkeypatch.setattr("flatledger.sources.batches.MOST_FOLDERS", 2)
    store = PageStore(spark, str(tmp_path))
    captures_df = read_table(spark, awkward, "captures")
    for load_index in range(5):
        store.load(captures_df.filter(f"capture_id % 5 = {load_index}"))
        assert max(len(store.attempts.batches()), len(store.contents.batches())) <= 2
    assert len({path.parents[2] for path in list_data_files(tmp_path)}) == 2
    assert_same_rows(store.read().drop("html"), query(awkward, "page_store"))


def test_diff_stream_deletes_only_partitions_superseded_by_late_snapshots(
    spark, awkward, tmp_path
):
    manifest = read_rows(awkward, "snapshot_manifest")
    changes_dir = tmp_path / "diff_stream/changes"
    for index, weeks in enumerate([(0, 1, 2, 11), (3, 9), (5, 7), (6,)]):
        arrivals = [row for row in manifest if row["snapshot_date"] in map(week, weeks)]
        write_rows(
            tmp_path / f"arrivals/{index}.parquet", "snapshot_manifest", arrivals
        )
        changes_df = diff_stream(spark, awkward, str(tmp_path), f"{tmp_path}/arrivals")
    assert_same_rows(changes_df, query(awkward, "diff_history"))
    assert list_data_files(changes_dir / f"batch=0/feed=single/snapshot_date={week(1)}")
    assert not (changes_dir / f"batch=0/feed=single/snapshot_date={week(11)}").exists()
    bytes_before_compaction = n_bytes(changes_dir)
    change_log_table(spark, str(changes_dir)).compact().free()
    assert bytes_before_compaction <= 2 * n_bytes(changes_dir)
