"""Streaming jobs over the fetcher's captures.

Captures may be late, duplicated or out of order. Late data is never dropped.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, collect_set, isnull, when

from flatledger.functions.fields import Field
from flatledger.functions.text import null_if_empty
from flatledger.operators.crawl import MULTI_PARTS, SINGLE_PARTS, Crawl
from flatledger.operators.pages import (
    get_latest_captures,
    latest_first_order,
    offer_details,
    page_fields,
    parse_captures,
    parse_pages,
)
from flatledger.operators.skew import first_per_key, join_lookup
from flatledger.operators.snapshots import read_snapshot_listings, filter_valid_ids
from flatledger.portal import DEFAULT_PORTAL, Portal
from flatledger.schema import (
    ADDED,
    LISTING_SCHEMA,
    PAGE_KEY,
    PAGE_SCHEMA,
    REPRICED,
    RUN_KEY,
    RUN_SCHEMA,
    SINGLE,
    SNAPSHOT_KEY,
)
from flatledger.scratch import (
    materialize,
    materialize_with_stats,
    materialize_with_dates,
    resolve_output_dir,
)
from flatledger.sources.batches import AppendTable, ReplaceTable
from flatledger.sources.inputs import read_store, read_table
from flatledger.sources.stores import PageStore
from flatledger.streaming.runner import run_stream

_CAPTURE_SCHEMA = (
    f"{PAGE_SCHEMA}, capture_id bigint, fetched_at timestamp, http_status int"
)
_EARLY_CHANGE_SCHEMA = (
    f"{RUN_SCHEMA}, link string, id string, change string, old_price string, price string, "
    "fetched_at timestamp, capture_id bigint"
)


def page_store_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    arrivals: str | None = None,
) -> DataFrame:
    """Upsert incoming captures into the `pages` table. The result matches the `page_store` batch job."""
    folder = f"{resolve_output_dir(spark, output)}/page_store_stream"

    def process_batch(captures_df: DataFrame, batch_id: int) -> None:
        PageStore(captures_df.sparkSession, f"{folder}/pages").load(
            captures_df, batch_id
        )

    run_stream(spark, source, "captures", folder, arrivals, process_batch)
    return PageStore(spark, f"{folder}/pages").read().drop("html")


def single_snapshot_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    arrivals: str | None = None,
    portal: Portal = DEFAULT_PORTAL,
) -> DataFrame:
    """Build snapshots of standalone listings during the crawl. The result matches the `single_snapshot` batch job."""
    folder = f"{resolve_output_dir(spark, output)}/single_snapshot_stream"

    def build_listings(runs_df: DataFrame, pages_df: DataFrame) -> DataFrame:
        return Crawl(
            runs_df,
            read_table(runs_df.sparkSession, source, "searches"),
            pages_df,
            portal=portal,
        ).single_listings

    schema = f"{RUN_SCHEMA}, line_no bigint, {LISTING_SCHEMA}"
    return _run_snapshot_stream(
        spark,
        source,
        folder,
        arrivals,
        page_fields(portal, SINGLE_PARTS),
        build_listings,
        schema,
    )


def multi_snapshot_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    arrivals: str | None = None,
    portal: Portal = DEFAULT_PORTAL,
) -> DataFrame:
    """Build snapshots of unit listings during the crawl. The result matches the `multi_snapshot` batch job."""
    folder = f"{resolve_output_dir(spark, output)}/multi_snapshot_stream"

    def build_listings(runs_df: DataFrame, pages_df: DataFrame) -> DataFrame:
        searches_df, link_files_df = (
            read_table(runs_df.sparkSession, source, name)
            for name in ("searches", "link_files")
        )
        return Crawl(
            runs_df, searches_df, pages_df, link_files_df, portal
        ).multi_listings

    schema = f"{RUN_SCHEMA}, {LISTING_SCHEMA}"
    return _run_snapshot_stream(
        spark,
        source,
        folder,
        arrivals,
        page_fields(portal, MULTI_PARTS),
        build_listings,
        schema,
    )


def _run_snapshot_stream(
    spark: SparkSession,
    source: str,
    folder: str,
    arrivals: str | None,
    wanted: dict[str, Field],
    build: Callable[[DataFrame, DataFrame], DataFrame],
    listing_types: str,
) -> DataFrame:
    """Parse each capture once into the `parsed` table, and use it to rebuild `listings` for the runs in each micro-batch.

    A single late page can add, remove or renumber any listing in its run, so the entire run is overwritten. A run is
    rebuilt only if the micro-batch changes the latest capture of one of its pages in this feed.
    """
    fields_schema = ", ".join(
        f"{kind} {field.dtype.simpleString()}" for kind, field in wanted.items()
    )
    parsed_table = AppendTable(
        spark, f"{folder}/parsed", f"{_CAPTURE_SCHEMA}, {fields_schema}", ["crawl_date"]
    )
    listings_table = ReplaceTable(
        spark, f"{folder}/listings", listing_types, RUN_KEY, ["link"], ["crawl_date"]
    )

    def process_batch(captures_df: DataFrame, batch_id: int) -> None:
        parsed_table.tidy(before=batch_id).append(
            parse_captures(captures_df, wanted), batch_id
        )
        batch_runs, dates = materialize_with_dates(
            parsed_table.read_batches([batch_id]).select(*RUN_KEY).distinct(),
            "crawl_date",
        )
        history_df = parsed_table.read_log().filter(col("crawl_date").isin(dates))
        versions_df = join_lookup(
            history_df, batch_runs, RUN_KEY, ["capture_id"], "left_semi"
        )
        updates_df = first_per_key(
            versions_df, PAGE_KEY, [*latest_first_order(), "batch"]
        ).filter(col("batch") == batch_id)
        changed_runs = materialize_with_stats(updates_df.select(*RUN_KEY).distinct())
        if changed_runs.n_rows:
            pages_df = get_latest_captures(
                join_lookup(
                    history_df.drop("batch"),
                    changed_runs,
                    RUN_KEY,
                    ["capture_id"],
                    "left_semi",
                )
            )
            listings_table.replace(
                changed_runs.rows, build(changed_runs.rows, pages_df), batch_id
            )

    run_stream(spark, source, "captures", folder, arrivals, process_batch)
    return listings_table.tidy().read()


def early_change_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    arrivals: str | None = None,
    portal: Portal = DEFAULT_PORTAL,
) -> DataFrame:
    """Flag new and repriced listings as soon as their offer page arrives, before the snapshot is complete.

    Offers are compared with the search's latest complete single-feed snapshot before the crawl date. The `verdicts`
    table gets a row for every offer page, flagged or not, so that a newer capture can clear an earlier alert.
    """
    folder = f"{resolve_output_dir(spark, output)}/early_change_stream"
    verdicts_table = AppendTable(
        spark, f"{folder}/verdicts", _EARLY_CHANGE_SCHEMA, ["crawl_date"]
    )

    def process_batch(captures_df: DataFrame, batch_id: int) -> None:
        pages_df = materialize(
            parse_pages(
                captures_df.filter("page_no = 1"), page_fields(portal, ["offer"])
            )
        )
        alerts_df = _detect_early_changes(
            offer_details(pages_df), *read_store(captures_df.sparkSession, source)
        )
        versions_df = pages_df.select(
            *RUN_KEY, col("url").alias("link"), "fetched_at", "capture_id"
        )
        verdicts_table.tidy().append(
            versions_df.join(alerts_df, [*RUN_KEY, "link"], "left"), batch_id
        )

    run_stream(spark, source, "captures", folder, arrivals, process_batch)
    latest_df = first_per_key(
        verdicts_table.read(), [*RUN_KEY, "link"], latest_first_order()
    )
    return latest_df.dropna(subset="change").drop("fetched_at", "capture_id")


def _detect_early_changes(
    offers_df: DataFrame, snapshot_rows_df: DataFrame, manifest_df: DataFrame
) -> DataFrame:
    grouped_manifest = manifest_df.filter(col("feed") == SINGLE).groupBy(
        "search_id", "feed"
    )
    dates_df = grouped_manifest.agg(collect_set("snapshot_date").alias("dates"))
    baseline_date = array_max(
        F.filter("dates", lambda date: date < col("crawl_date"))
    ).alias("snapshot_date")
    baselines = (
        offers_df.select(*RUN_KEY)
        .distinct()
        .join(dates_df, "search_id")
        .select(*RUN_KEY, "feed", baseline_date)
    )
    baselines = materialize_with_stats(baselines.dropna())

    priced_df = (
        filter_valid_ids(offers_df)
        .filter(col("price") != "")
        .select(*RUN_KEY, "link", "id", "price")
    )
    comparable_df = join_lookup(priced_df, baselines, RUN_KEY, ["link"])
    listings_df = read_snapshot_listings(
        snapshot_rows_df, baselines.rows.select(*SNAPSHOT_KEY).distinct()
    )
    old_prices_df = listings_df.select(
        *SNAPSHOT_KEY, "id", null_if_empty("price").alias("old_price")
    )
    changed_df = join_lookup(
        comparable_df, old_prices_df, [*SNAPSHOT_KEY, "id"], ["link"], "left"
    ).filter("not price <=> old_price")
    return changed_df.withColumn(
        "change", when(isnull("old_price"), ADDED).otherwise(REPRICED)
    )
