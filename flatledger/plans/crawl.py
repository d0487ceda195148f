"""Jobs that build snapshots and their intermediate tables from captured pages."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col

from flatledger.operators import crawl as steps
from flatledger.operators import pages
from flatledger.operators.crawl import ALL_PARTS, MULTI_PARTS, SINGLE_PARTS, Crawl
from flatledger.portal import DEFAULT_PORTAL, Portal
from flatledger.schema import LISTING_HEADERS, RUN_KEY, RUN_SCHEMA
from flatledger.scratch import resolve_output_dir
from flatledger.sources.files import (
    read_whole_files,
    replace_with_markers,
    write_csv,
    write_lines,
    write_table,
)
from flatledger.sources.inputs import read_table
from flatledger.sources.stores import rejects_table

_RUN_PARTITION_COLUMNS = ["crawl_date", "search_id"]


def open_crawl(
    spark: SparkSession,
    source: str,
    parts: list[str],
    portal: Portal,
    crawl_dates: list[date] | None = None,
    link_files: DataFrame | None = None,
) -> Crawl:
    """Load the runs in `source`, optionally filtered to `crawl_dates`, and parse the given `parts` of their pages."""
    captures = read_table(spark, source, "captures")
    if crawl_dates is not None:
        captures = captures.filter(col("crawl_date").isin(crawl_dates))
    if link_files is None and "investment" in parts:
        link_files = read_table(spark, source, "link_files")
    parsed = pages.parse_pages(captures, pages.page_fields(portal, parts))
    return Crawl(
        captures, read_table(spark, source, "searches"), parsed, link_files, portal
    )


def write_rejects(rejects: DataFrame, crawl: Crawl, path: str) -> DataFrame:
    """Atomically replace and return the rejects of the crawl's runs, leaving other runs' files untouched."""
    return rejects_table(rejects.sparkSession, path).update(crawl.runs, rejects)


def write_link_lists(crawl: Crawl, path: str) -> None:
    write_lines(
        crawl.link_list, crawl.runs.select(*_RUN_PARTITION_COLUMNS), "pos", "url", path
    )


def _write_snapshots(listings: DataFrame, runs: DataFrame, path: str) -> None:
    write_csv(
        listings,
        runs.select(*_RUN_PARTITION_COLUMNS),
        "line_no",
        LISTING_HEADERS,
        path,
        keep_others=True,
    )


def search_urls(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    portal: Portal = DEFAULT_PORTAL,
) -> DataFrame:
    """Build the URL of every saved search and of the page that shows its result count.

    Writes `search_urls`, the fetcher's seed URLs.
    """
    urls = steps.search_urls(read_table(spark, source, "searches"), portal).drop(
        "origin"
    )
    return write_table(urls, f"{resolve_output_dir(spark, output)}/search_urls")


def result_counters(
    spark: SparkSession, source: str, portal: Portal = DEFAULT_PORTAL
) -> DataFrame:
    """Return each run's raw and parsed result counter, to help diagnose missing or truncated snapshots.

    `n_pages` is null where the counter is missing or cannot be parsed.
    """
    runs = open_crawl(spark, source, ["search"], portal).runs
    return runs.select(*RUN_KEY, "counter", "page_size", "total", "n_pages")


def search_page_plan(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    portal: Portal = DEFAULT_PORTAL,
) -> DataFrame:
    """List the result pages expected from each run's counter, and whether each was captured.

    Writes `result_page_urls` for the fetcher, and the runs without a parseable counter to `counter_rejects`.
    """
    output = resolve_output_dir(spark, output)
    crawl = open_crawl(spark, source, ["search"], portal)
    write_table(crawl.counter_rejects, f"{output}/counter_rejects")
    plan = crawl.result_pages.select(
        *RUN_KEY, "result_page", "url", "page_size", "total", "n_pages", "captured"
    )
    return write_table(plan, f"{output}/result_page_urls")


def advert_cards(
    spark: SparkSession, source: str, portal: Portal = DEFAULT_PORTAL
) -> DataFrame:
    """Extract title, address, link and floor of every advert card on the planned result pages."""
    return open_crawl(spark, source, ["search", "cards"], portal).cards


def offer_details(
    spark: SparkSession, source: str, portal: Portal = DEFAULT_PORTAL
) -> DataFrame:
    """Extract id, prices, area, rooms, elevator and rent from every captured stand-alone advert."""
    captures = read_table(spark, source, "captures")
    return pages.offer_details(
        pages.parse_pages(captures, pages.page_fields(portal, ["offer"]))
    )


def single_snapshot(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    crawl_dates: list[date] | None = None,
    portal: Portal = DEFAULT_PORTAL,
) -> DataFrame:
    """Build each run's snapshot of stand-alone adverts from its result pages and offer pages.

    Adverts are deduplicated, keeping the first occurrence that has all required fields. Writes one CSV per
    run to `single`, and rejected records to `single_rejects`. A run without a parseable counter gets no
    snapshot, since an empty one would mark all its adverts as ended. A rerun overwrites only its own runs'
    output; if a run no longer has a parseable counter, a marker file replaces its CSV.
    """
    output = resolve_output_dir(spark, output)
    crawl = open_crawl(spark, source, SINGLE_PARTS, portal, crawl_dates)
    replace_with_markers(
        crawl.runs_without_counter.select(*_RUN_PARTITION_COLUMNS),
        crawl.dates,
        f"{output}/single",
        "bad_counter",
    )
    _write_snapshots(crawl.single_listings, crawl.runs_with_counter, f"{output}/single")
    write_rejects(crawl.single_rejects, crawl, f"{output}/single_rejects")
    return crawl.single_listings


def investment_link_list(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    crawl_dates: list[date] | None = None,
    portal: Portal = DEFAULT_PORTAL,
) -> DataFrame:
    """List each run's investments: those pinned to the search, then any others found on its result pages.

    Writes one text file per run to `link_lists`, even if empty. A rerun overwrites only its own runs' output.
    """
    crawl = open_crawl(
        spark,
        source,
        ["search"],
        portal,
        crawl_dates,
        read_table(spark, source, "link_files"),
    )
    write_link_lists(crawl, f"{resolve_output_dir(spark, output)}/link_lists")
    return crawl.link_list


def investment_urls(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    portal: Portal = DEFAULT_PORTAL,
) -> DataFrame:
    """Build the URL to fetch for each investment in each run, with the price cap applied.

    Writes `investment_urls` for the fetcher.
    """
    crawl = open_crawl(
        spark,
        source,
        ["search"],
        portal,
        link_files=read_table(spark, source, "link_files"),
    )
    urls = steps.investment_urls(crawl.investments, portal).drop("origin")
    return write_table(urls, f"{resolve_output_dir(spark, output)}/investment_urls")


def investment_paging(
    spark: SparkSession, source: str, portal: Portal = DEFAULT_PORTAL
) -> DataFrame:
    """Flag each investment's reachable captured pages: those up to the first without a working next button."""
    paging = open_crawl(spark, source, ["search", "investment"], portal).paging
    n_anchors = array_size("hrefs").alias("n_anchors")
    return paging.select(
        *RUN_KEY, "investment_url", "page_no", "is_last", "reached", n_anchors
    )


def unit_links(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    portal: Portal = DEFAULT_PORTAL,
) -> DataFrame:
    """Extract each run's distinct unit links from its investment pages.

    Writes `unit_urls` for the fetcher.
    """
    links = open_crawl(spark, source, ["search", "investment"], portal).unit_links
    return write_table(links, f"{resolve_output_dir(spark, output)}/unit_urls")


def unit_details(
    spark: SparkSession, source: str, portal: Portal = DEFAULT_PORTAL
) -> DataFrame:
    """Extract id, prices, address, title and labelled attributes from every captured unit page."""
    captures = read_table(spark, source, "captures")
    return pages.unit_details(
        pages.parse_pages(captures, pages.page_fields(portal, ["unit"]))
    )


def multi_snapshot(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    crawl_dates: list[date] | None = None,
    portal: Portal = DEFAULT_PORTAL,
    link_lists: str | None = None,
) -> DataFrame:
    """Build each run's snapshot of units by following the pagination of its investments.

    Investments come from the run's result pages and from the search's link file. If `link_lists` is given, the
    run's text files there (written by `investment_link_list`) replace the link file. There is one row per unit
    link, so an id with two links appears twice. Writes one CSV per run to `multi`, and rejected records
    to `multi_rejects`. A rerun overwrites only its own runs' output.
    """
    output = resolve_output_dir(spark, output)
    link_files = read_whole_files(spark, link_lists, RUN_SCHEMA) if link_lists else None
    crawl = open_crawl(spark, source, MULTI_PARTS, portal, crawl_dates, link_files)
    _write_snapshots(crawl.numbered_multi_listings, crawl.runs, f"{output}/multi")
    write_rejects(crawl.multi_rejects, crawl, f"{output}/multi_rejects")
    return crawl.multi_listings


def crawl_rejects(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    crawl_dates: list[date] | None = None,
    portal: Portal = DEFAULT_PORTAL,
) -> DataFrame:
    """List every counter, page, card and unit rejected from the snapshots, with its link and reason.

    Writes `rejects`. A rerun overwrites only its own runs' output.
    """
    crawl = open_crawl(spark, source, ALL_PARTS, portal, crawl_dates)
    return write_rejects(
        crawl.rejects, crawl, f"{resolve_output_dir(spark, output)}/rejects"
    )
