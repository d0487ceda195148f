"""Test that table update jobs are incremental, idempotent and recover from interrupted writes."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from flatledger.plans import changes, exchange, lifecycle, quality, weekly
from flatledger.sources.batches import ReplaceTable
from flatledger.sources.inputs import read_store
from flatledger.sources.stores import PageStore, SnapshotStore
from tests.support import by_hand
from tests.support.stops import stopped_at
from tests.support.tables import (
    SCHEMAS,
    assert_same_rows,
    list_data_files,
    make_utc_timestamp,
    query,
    read_rows,
    week,
    write_rows,
    write_tables,
)


def test_snapshot_health_after_migrating_from_working_folders(spark, awkward, tmp_path):
    source = tmp_path / "in"
    output = f"{tmp_path}/out"
    for name in ("searches", "captures", "link_files", "snapshot_files"):
        write_rows(source / f"{name}.parquet", name, read_rows(awkward, name))
    exchange.publish_snapshot_files(spark, str(source), output)
    weekly.publish_snapshots(spark, str(source), output)

    row_counts = {key: len(rows) for key, rows in by_hand.crawl(awkward).built.items()}
    row_counts |= {
        tuple(row.values())[:3]: row["n_rows"]
        for row in by_hand.publish_snapshot_files(awkward)
    }
    assert {
        row[:3]: row.n_rows for row in quality.snapshot_health(spark, output).collect()
    } == row_counts


def test_weekly_run_uses_late_arriving_history_after_files_are_published(
    spark, awkward, tmp_path
):
    output = f"{tmp_path}/out"
    tables = {name: read_rows(awkward, name) for name in SCHEMAS}
    files = [file | {"saved_on": week(-3)} for file in tables["snapshot_files"]]
    early_manifest = [
        row for row in tables["snapshot_manifest"] if row["snapshot_date"] <= week(2)
    ]
    source = write_tables(
        tmp_path / "in",
        **tables | {"snapshot_files": files, "snapshot_manifest": early_manifest},
    )
    exchange.publish_snapshot_files(spark, source, output)
    weekly.publish_snapshots(spark, source, output)
    actual_df = weekly.weekly_run(spark, awkward, output).filter(
        f"previous_date >= '{week(0)}'"
    )
    assert_same_rows(actual_df, by_hand.weekly_run(awkward))


def test_compaction_preserves_complete_snapshots_across_interruptions_and_reruns(
    spark, tmp_path
):
    def make_row(week_no, **fields):
        return {
            "search_id": 1,
            "feed": "single",
            "snapshot_date": week(week_no),
            **fields,
        }

    rows = [
        make_row(week_no, line_no=n, id=advert_id)
        for week_no in (0, 1, 2, 6)
        for n, advert_id in enumerate(["", None, ""])
    ]
    manifest = [
        make_row(week_no, completed_at=make_utc_timestamp(week(completed_week)))
        for week_no, completed_week in [(0, 3), (0, 0), (0, 0), (5, 5)]
    ]
    source = write_tables(
        tmp_path / "in", listing_snapshots=rows, snapshot_manifest=manifest
    )
    rows, store = read_rows(source, "listing_snapshots"), SnapshotStore(
        spark, f"{tmp_path}/store"
    )
    for _ in range(2):
        store.load(*read_store(spark, source))

    with stopped_at("store/rows", batch=2, after_writing=False):
        weekly.compact_snapshot_store(spark, str(tmp_path))
    assert_same_rows(store.rows(), rows)
    outcomes = [
        (0, "kept", 3, 0, make_utc_timestamp(week(0)), 5),
        (1, "abandoned", 0, 3, None, 0),
        (2, "pending", 3, 0, None, 0),
        (5, "kept", 0, 0, make_utc_timestamp(week(5)), 1),
        (6, "pending", 3, 0, None, 0),
    ]
    columns = ["state", "n_rows", "n_set_aside", "completed_at", "n_folded"]
    expected = [
        make_row(week_no, **dict(zip(columns, values))) for week_no, *values in outcomes
    ]
    assert_same_rows(weekly.compact_snapshot_store(spark, str(tmp_path)), expected)

    files_before = list_data_files(tmp_path / "store")
    weekly.compact_snapshot_store(spark, str(tmp_path))
    assert (
        list_data_files(tmp_path / "store") == files_before
        and store.manifest().count() == 2
    )
    assert len(store.rows().inputFiles()) == 3
    assert_same_rows(
        store.rows(), [row for row in rows if row["snapshot_date"] != week(1)]
    )
    assert_same_rows(
        store.set_aside(), [row for row in rows if row["snapshot_date"] == week(1)]
    )


def test_replace_table_accepts_writes_after_compaction_and_ignores_incomplete_compaction(
    spark, tmp_path
):
    table = ReplaceTable(spark, str(tmp_path), "key int, value int", ["key"], ["value"])
    for batch_id in range(3):
        batch_df = spark.createDataFrame(
            [(batch_id, batch_id), (batch_id + 1, batch_id)], "key int, value int"
        )
        table.replace(batch_df, batch_df)
        if batch_id == 1:
            table.compact()
    (tmp_path / "_compacted/batch=2").mkdir()
    assert table.batches() == [1, 2] and sorted(table.read().collect()) == [
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 2),
    ]


def test_weekly_run_writes_nothing_for_invalid_input(spark, tmp_path):
    source = write_tables(tmp_path / "in")
    captures_path = Path(source, "captures.parquet")
    pq.write_table(pq.read_table(captures_path).drop(["html"]), captures_path)
    with pytest.raises(ValueError, match="captures.html is missing"):
        weekly.weekly_run(spark, source, f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_page_store_handles_overlapping_loads(spark, awkward, tmp_path):
    captures = read_rows(awkward, "captures")
    weekly.page_store(
        spark, write_tables(tmp_path / "a", captures=captures[:600]), str(tmp_path)
    )
    second_source = write_tables(tmp_path / "b", captures=captures[400:])
    with stopped_at("contents", batch=1, after_writing=False):
        weekly.page_store(spark, second_source, str(tmp_path))
    assert_same_rows(
        weekly.page_store(spark, second_source, str(tmp_path)),
        query(awkward, "page_store"),
    )

    stored_df = (
        PageStore(spark, f"{tmp_path}/pages")
        .contents.read()
        .select("capture_id", "html")
    )
    assert dict(stored_df.collect()) == {
        c["capture_id"]: c["html"] for c in by_hand.crawl(awkward).counting.values()
    }


@pytest.mark.parametrize(
    "name, table",
    [("listing_register_merge", "register"), ("price_history", "price_history")],
)
def test_incremental_merge_handles_late_manifest_entries_and_interruption(
    spark, awkward, tmp_path, name, table
):
    job = getattr(lifecycle, name)
    output = str(tmp_path)
    early_manifest = [
        row
        for row in read_rows(awkward, "snapshot_manifest")
        if row["completed_at"].date() <= week(3)
    ]
    rows = read_rows(awkward, "listing_snapshots")
    early_source = write_tables(
        tmp_path / "in", listing_snapshots=rows, snapshot_manifest=early_manifest
    )
    job(spark, early_source, output, through=week(1))
    assert_same_rows(
        job(spark, early_source, output, dates_per_merge=1), query(early_source, name)
    )

    with stopped_at(table, batch=3, after_writing=False):
        job(spark, awkward, output)
    assert_same_rows(job(spark, awkward, output), query(awkward, name))

    files_before = list_data_files(tmp_path / table)
    job(spark, awkward, output)
    assert list_data_files(tmp_path / table) == files_before


@pytest.mark.parametrize(
    "name, table",
    [("listing_register_merge", "register"), ("price_history", "price_history")],
)
def test_merge_writes_only_changed_adverts(spark, tmp_path, name, table):
    rows = [
        {
            "search_id": 1,
            "feed": "multi",
            "snapshot_date": week(n),
            "line_no": 1,
            "id": str(n),
        }
        for n in range(4)
    ]
    source = write_tables(
        tmp_path / "in", listing_snapshots=rows, snapshot_manifest=rows
    )
    assert (
        getattr(lifecycle, name)(
            spark, source, str(tmp_path), dates_per_merge=3
        ).count()
        == 4
    )
    assert sorted(pq.read_table(tmp_path / table / "batch=1")["id"].to_pylist()) == [
        "2",
        "3",
    ]


def test_change_log_backfill_is_idempotent(spark, awkward, tmp_path):
    for _ in range(2):
        changes.diff_history(spark, awkward, str(tmp_path))
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/change_history"), query(awkward, "diff_history")
    )
    assert list_data_files(
        tmp_path / f"change_history/feed=single/snapshot_date={week(1)}"
    )
