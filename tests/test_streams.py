"""Check that streaming jobs match the batch result regardless of arrival order, micro-batching and restarts."""

from random import Random

import pytest

from flatledger.cli import discover_jobs
from flatledger.session import STATE_STORE_PROVIDER_CONF
from tests.support.expected import EXPECTED
from tests.support.stops import stopped_at
from tests.support.tables import assert_same_rows, read_rows, week, write_rows

# Stream name -> (input table, column the input must be ordered by, table whose write triggers the injected failure).
STREAMS = {
    "page_store_stream": ("captures", None, "attempts"),
    "single_snapshot_stream": ("captures", None, "parsed"),
    "multi_snapshot_stream": ("captures", None, "parsed"),
    "early_change_stream": ("captures", None, "verdicts"),
    "fetch_health_stream": ("captures", None, "hours"),
    "crawl_sessions_stream": ("captures", None, "slots"),
    "diff_stream": ("snapshot_manifest", None, "announced"),
    "outbox_stream": ("snapshot_manifest", "completed_at", "outbox"),
    "price_low_alert_stream": ("listing_snapshots", "snapshot_date", "lows"),
}


def split_into_micro_batches(rows, order_col):
    """Split rows into three micro-batches: by range of `order_col` if given, otherwise randomly with some duplicates."""
    if order_col:
        values = sorted({row[order_col] for row in rows})
        return [
            [
                row
                for row in rows
                if 3 * values.index(row[order_col]) // len(values) == n
            ]
            for n in range(3)
        ]
    Random(2).shuffle(rows)
    return [rows[0::3], rows[1::3] + rows[0::12], rows[2::3] + rows[1::12]]


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_result_despite_reordering_and_restart(
    spark, awkward, tmp_path, name
):
    table, order_col, failure_table = STREAMS[name]
    first_batch, second_batch, third_batch = split_into_micro_batches(
        read_rows(awkward, table), order_col
    )

    def run_micro_batch(file_name, rows):
        write_rows(tmp_path / "arrivals" / file_name, table, rows)
        return discover_jobs()[name](
            spark, awkward, f"{tmp_path}/out", f"{tmp_path}/arrivals"
        )

    run_micro_batch("1.parquet", first_batch)
    with stopped_at(failure_table, batch=1, after_writing=True):
        run_micro_batch("2.parquet", second_batch)
    assert_same_rows(run_micro_batch("3.parquet", third_batch), EXPECTED[name](awkward))


@pytest.mark.parametrize("name", STREAMS)
def test_backfill_from_stored_table(spark, sample, name):
    assert_same_rows(discover_jobs()[name](spark, sample), EXPECTED[name](sample))


def test_backfill_reads_partitioned_table_in_place(spark, awkward, tmp_path):
    name = "fetch_health_stream"
    captures_df = spark.read.parquet(f"{awkward}/captures.parquet")
    captures_df.write.parquet(
        f"{tmp_path}/captures.parquet", partitionBy=["crawl_date", "kind"]
    )
    assert_same_rows(
        discover_jobs()[name](spark, str(tmp_path), str(tmp_path)),
        EXPECTED[name](awkward),
    )
    assert (tmp_path / name / "progress/commits/1").exists() and not (
        tmp_path / name / "arrivals"
    ).exists()


def test_backfill_resumes_after_partial_write_and_accepts_new_batches(
    spark, awkward, tmp_path
):
    name = "price_low_alert_stream"
    expected_alerts = EXPECTED[name](awkward)
    arrivals_dir = tmp_path / name / "arrivals"
    with stopped_at("arrivals", batch=1, after_writing=False):
        discover_jobs()[name](spark, awkward, str(tmp_path))
    assert_same_rows(
        discover_jobs()[name](spark, awkward, str(tmp_path)), expected_alerts
    )

    low_price_listing = expected_alerts[0] | {
        "snapshot_date": week(20),
        "price": "1 zł",
    }
    write_rows(
        arrivals_dir / "batch=3/new.parquet", "listing_snapshots", [low_price_listing]
    )
    assert (
        discover_jobs()[name](spark, awkward, str(tmp_path), str(arrivals_dir)).count()
        == len(expected_alerts) + 1
    )


@pytest.mark.parametrize(
    "name, n_files",
    [
        ("fetch_health_stream", 1),
        ("fetch_health_stream", 3),
        ("diff_stream", 2),
        ("price_low_alert_stream", 3),
    ],
)
def test_resumed_backfill_picks_up_new_source_file(
    spark, awkward, tmp_path, name, n_files
):
    table, order_col, _ = STREAMS[name]
    first_batch, second_batch, third_batch = split_into_micro_batches(
        read_rows(awkward, table), order_col
    )
    if table != "listing_snapshots":
        write_rows(
            tmp_path / "listing_snapshots.parquet",
            "listing_snapshots",
            read_rows(awkward, "listing_snapshots"),
        )
    for file_no in range(n_files):
        write_rows(
            tmp_path / f"{table}.parquet/{file_no}.parquet",
            table,
            (first_batch + second_batch)[file_no::n_files],
        )
    discover_jobs()[name](spark, str(tmp_path), str(tmp_path))
    write_rows(tmp_path / f"{table}.parquet/new.parquet", table, third_batch)
    assert_same_rows(
        discover_jobs()[name](spark, str(tmp_path), str(tmp_path)),
        EXPECTED[name](awkward),
    )


def test_state_store_defaults_to_rocksdb_when_unconfigured(spark, awkward, tmp_path):
    original_provider = spark.conf.get(STATE_STORE_PROVIDER_CONF)
    spark.conf.unset(STATE_STORE_PROVIDER_CONF)
    try:
        discover_jobs()["fetch_health_stream"](spark, awkward, str(tmp_path))
        assert spark.conf.get(STATE_STORE_PROVIDER_CONF, None) is None
    finally:
        spark.conf.set(STATE_STORE_PROVIDER_CONF, original_provider)
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "fetch_health_stream/progress/offsets/0").read_text()
    )


def test_skips_rebuild_when_captures_change_no_feed_pages(spark, awkward, tmp_path):
    captures = read_rows(awkward, "captures")
    for batch_no, rows in enumerate(
        [[row for row in captures if row["kind"] != "unit"], captures]
    ):
        write_rows(tmp_path / f"arrivals/{batch_no}.parquet", "captures", rows)
        listings_df = discover_jobs()["single_snapshot_stream"](
            spark, awkward, str(tmp_path), f"{tmp_path}/arrivals"
        )
    assert_same_rows(listings_df, EXPECTED["single_snapshot"](awkward))
    assert not (tmp_path / "single_snapshot_stream/listings/batch=1").exists()
