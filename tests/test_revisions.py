"""Check that the store, change log, reports and outbox stay consistent after late data, reruns and withdrawals."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from flatledger.operators.endings import classify_end_causes
from flatledger.plans import crawl
from flatledger.schema import SNAPSHOT_KEY, SNAPSHOT_SCHEMA
from flatledger.sources.inputs import read_snapshot_csv
from tests.support import by_hand
from tests.support.tables import (
    SCHEMAS,
    list_data_files,
    make_utc_timestamp,
    read_rows,
    week,
    write_tables,
)


def write_modified_tables(source, output_dir, **overrides):
    return write_tables(
        output_dir, **{name: read_rows(source, name) for name in SCHEMAS} | overrides
    )


def write_tables_without_counters(source, output_dir, crawl_date):
    """Copy the tables, corrupting the captures for `crawl_date` so that no result counter can be parsed."""
    captures = read_rows(source, "captures")
    for capture in captures:
        if capture["crawl_date"] == crawl_date and capture["html"]:
            capture["html"] = capture["html"].replace("ItemsCounter", "Other")
    return write_modified_tables(source, output_dir, captures=captures)


def test_withdrawal_marker_replaces_csv_when_result_counter_is_missing(
    spark, awkward, tmp_path
):
    partition_dir = tmp_path / f"single/crawl_date={week(9)}"
    crawl.single_snapshot(spark, awkward, str(tmp_path), [week(9), week(10)])
    run_dirs = [path.parent for path in list_data_files(partition_dir)]
    unaffected_files = list_data_files(tmp_path / f"single/crawl_date={week(10)}")
    crawl.single_snapshot(
        spark,
        write_tables_without_counters(awkward, tmp_path / "in", week(9)),
        str(tmp_path),
        [week(9)],
    )

    markers = [
        (path.parent, path.suffix, path.read_text())
        for path in list_data_files(partition_dir)
    ]
    assert run_dirs and markers == [
        (run_dir, ".nil", "withdrawn: bad_counter\n") for run_dir in run_dirs
    ]
    assert all(path.exists() for path in unaffected_files)
    with pytest.raises(Exception, match="(?i)header"):
        read_snapshot_csv(spark, str(run_dirs[0])).collect()


def write_snapshot_list(path, keys):
    path.write_text(
        "".join(f"{','.join(map(str, key))}\n" for key in [SNAPSHOT_KEY, *keys])
    )
    return str(path)


def read_snapshots_excluding(source, excluded_keys):
    return {
        key: rows
        for key, rows in by_hand.read_complete_snapshots(source).items()
        if key not in excluded_keys
    }


@pytest.fixture(scope="module")
def history(awkward, tmp_path_factory):
    """Copy the `awkward` tables, making one week's manifest entries arrive late for both feeds of every search."""
    manifest = read_rows(awkward, "snapshot_manifest")
    delayed_manifest = [
        (
            row | {"completed_at": make_utc_timestamp(week(30))}
            if row["snapshot_date"] == week(3)
            else row
        )
        for row in manifest
    ]
    return write_modified_tables(
        awkward, tmp_path_factory.mktemp("history"), snapshot_manifest=delayed_manifest
    )


def test_ended_listing_is_classified_by_first_matching_cause(spark):
    def make_df(extra_schema, *rows):
        dated_rows = [
            (search_id, feed, week(1), *rest) for search_id, feed, *rest in rows
        ]
        return spark.createDataFrame(
            dated_rows, f"{SNAPSHOT_SCHEMA}, {extra_schema}"
        ).selectExpr("*", "snapshot_date as crawl_date")

    ended_df = make_df(
        "id string, link string, cause string",
        (1, "single", "1", "/a", "still_listed"),
        (1, "single", "2", "/a?ref=1", "rejected"),
        (1, "multi", "2", "/a", "seen_elsewhere"),
        (1, "multi", "3", None, "crawl_gap"),
        (1, "single", "3", None, "gone"),
        (2, "single", "02", "/a", "crawl_gap"),
        (3, "multi", "4", "/a", "gone"),
    ).drop("crawl_date")
    listings_df = make_df(
        "id string",
        (1, "single", " 1 "),
        (1, "single", "1"),
        (2, "multi", "2"),
        (1, "single", None),
    )
    rejects_df = make_df(
        "link string", (1, "single", "/a?x?y"), (1, "single", "/a"), (1, "single", None)
    )
    refetches_df = make_df(
        "kind string", (1, None, "investment"), (2, None, "search"), (3, None, "unit")
    ).drop("feed")
    actual_df = classify_end_causes(
        ended_df.drop("cause"), listings_df, rejects_df, refetches_df
    )
    assert Counter(actual_df.collect()) == Counter(ended_df.collect())
