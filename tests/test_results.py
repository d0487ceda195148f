"""Check every job that has an exact result against its SQL or pure-Python reference implementation."""

import pytest

from flatledger.cli import discover_jobs
from tests.support.expected import EXPECTED
from tests.support.tables import assert_same_rows, write_tables

BATCH_JOBS = sorted(name for name in EXPECTED if not name.endswith("_stream"))


@pytest.mark.parametrize("tables", ["awkward", "sample"])
@pytest.mark.parametrize("name", BATCH_JOBS)
def test_job_matches_reference(spark, request, name, tables):
    source = request.getfixturevalue(tables)
    expected = EXPECTED[name](source)
    assert expected
    assert_same_rows(discover_jobs()[name](spark, source), expected)


@pytest.mark.parametrize(
    "name",
    [
        "address_repair",
        "comparable_listings",
        "diff_history",
        "district_bargains",
        "export_changes_csv",
        "investment_link_list",
        "location_price_rollup",
        "near_duplicate_adverts",
        "property_clusters",
        "search_overlap",
        "single_snapshot",
    ],
)
def test_job_matches_reference_with_hot_keys(spark, awkward, split_everything, name):
    assert_same_rows(discover_jobs()[name](spark, awkward), EXPECTED[name](awkward))


@pytest.mark.parametrize(
    "name",
    [
        "diff_stream",
        "expire_page_archive",
        "export_snapshot_csv",
        "mail_outbox",
        "relisting_chains",
        "weekly_run",
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, name):
    assert discover_jobs()[name](spark, write_tables(tmp_path)).count() == 0
