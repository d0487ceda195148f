"""Tests for the command-line interface."""

from datetime import date

import pytest

from flatledger import cli
from flatledger.portal import Portal
from tests.support.tables import query


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *args: spark)
    return lambda *args: cli.main(list(map(str, args)))


def test_options_are_derived_from_job_parameters():
    argv = [
        "weekly_run",
        "--source",
        "in",
        "--crawl-dates",
        "2025-04-28",
        "--portal",
        '{"counter_suffix": ""}',
    ]
    options = cli.build_parser().parse_args(argv)
    assert (options.crawl_dates, options.portal) == (
        [date(2025, 4, 28)],
        Portal(counter_suffix=""),
    )


def test_writes_result_to_output_subdirectory(spark, run, awkward, tmp_path):
    (tmp_path / "notes.txt").write_text("not the job's")
    run("filter_listings", "--source", awkward, "--output", tmp_path, "--price-cap", 0)
    assert {
        row.price for row in spark.read.parquet(f"{tmp_path}/filter_listings").collect()
    } == {"0 zł"}
    assert (tmp_path / "notes.txt").exists()


def test_prints_rows_when_output_is_omitted(run, awkward, capsys):
    run("search_overlap", "--source", awkward)
    assert (
        str(query(awkward, "search_overlap")[0]["jaccard"]) in capsys.readouterr().out
    )
