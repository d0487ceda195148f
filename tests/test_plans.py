"""Test the query plan properties that matter at scale."""

import re

import pytest

from flatledger.operators.pages import page_fields, parse_pages
from flatledger.plans import changes, market, weekly
from flatledger.portal import DEFAULT_PORTAL
from flatledger.sources.inputs import read_store, read_table
from tests.support.tables import assert_same_rows, query, read_rows, week, write_rows


def get_formatted_plan(df):
    return df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@pytest.fixture
def plans_of(spark, awkward, monkeypatch):
    """Return a function that runs a job and returns the query plans of its checkpoints, then of its result."""
    dataframe_cls, plans = type(spark.range(1)), []
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: plans.append(get_formatted_plan(df)) or original_checkpoint(df),
    )

    def collect_plans(job):
        result_df = job(spark, awkward)
        return [*plans, get_formatted_plan(result_df)]

    return collect_plans


def get_shuffled_columns(plan):
    return re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)


def test_diff_uses_one_pruned_scan_one_shuffle_and_no_python_udfs(plans_of):
    [plan] = [
        plan
        for plan in plans_of(changes.snapshot_diff)
        if "line_no" in plan or "link:string" in plan
    ]
    assert plan.count(") Scan parquet") == len(get_shuffled_columns(plan)) == 1
    assert (
        "In(snapshot_date" in plan
        and "title" not in plan
        and not re.search("Python|Arrow", plan)
    )


def test_html_is_not_shuffled(spark, awkward, tmp_path):
    for file_no in range(8):
        write_rows(
            tmp_path / f"captures.parquet/{file_no}.parquet",
            "captures",
            read_rows(awkward, "captures"),
        )
    pages_df = parse_pages(
        read_table(spark, str(tmp_path), "captures"),
        page_fields(DEFAULT_PORTAL, ["offer"]),
    )
    [columns] = get_shuffled_columns(get_formatted_plan(pages_df))
    assert "html" not in columns and "EqualTo(kind,offer)" in get_formatted_plan(
        pages_df
    )


def test_location_filter_is_pushed_down_to_scan(plans_of):
    [plan] = plans_of(market.filter_listings)
    assert "StringContains(city" in plan and not get_shuffled_columns(plan)


def test_price_trend_prunes_title_and_link_columns(plans_of):
    assert not re.search("title|link", "".join(plans_of(market.city_price_trend)))


def test_weekly_run_checkpoint_count_is_bounded(plans_of):
    assert len(plans_of(weekly.weekly_run)[:-1]) <= 12


def test_latest_date_is_found_without_scanning_earlier_partitions(
    spark, awkward, tmp_path
):
    snapshots_df, manifest_df = read_store(spark, awkward)
    snapshots_df.write.parquet(
        f"{tmp_path}/listing_snapshots.parquet", partitionBy=["snapshot_date"]
    )
    manifest_df.write.parquet(f"{tmp_path}/snapshot_manifest.parquet")
    # Add a deliberately corrupt file so that any scan of the earliest partition fails.
    (
        tmp_path / f"listing_snapshots.parquet/snapshot_date={week(0)}/damaged.parquet"
    ).write_bytes(b"no table")
    assert_same_rows(
        market.district_bargains(spark, str(tmp_path)),
        query(awkward, "district_bargains"),
    )
