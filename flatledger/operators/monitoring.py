"""Crawl quality metrics: listing and reject counts, pages to refetch, and drift in the portal's markup."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnull,
    lag,
    lit,
    sha2,
    try_divide,
    unhex,
    when,
)

from flatledger.functions import fields, labels
from flatledger.functions.values import money
from flatledger.operators.crawl import Crawl
from flatledger.operators.extract import explode_structs
from flatledger.operators.pages import (
    CAPTURE_COLUMNS,
    get_latest_captures,
    fetch_outcomes,
    extract_ok_page_values,
    label_value_field,
    parse_pages,
)
from flatledger.operators.skew import join_lookup
from flatledger.operators.snapshots import build_calendar, filter_valid_ids
from flatledger.portal import DEFAULT_SELECTORS, Portal
from flatledger.schema import MULTI, PAGE_KEY, RUN_KEY, SINGLE


def run_summary(crawl: Crawl) -> DataFrame:
    """Count listings, rejects and cards with a duplicate id per run and feed."""
    feed_key = [*RUN_KEY, "feed"]
    n_valid = count("*").alias("n_valid")
    valid_cards = crawl.checked_cards.filter(isnull("reason")).withColumn(
        "feed", lit(SINGLE)
    )
    valid_units = crawl.checked_units.filter(isnull("reason")).withColumn(
        "feed", lit(MULTI)
    )
    single_counts = valid_cards.groupBy(*feed_key).agg(
        n_valid, count_distinct("id").alias("n_listings")
    )
    multi_counts = valid_units.groupBy(*feed_key).agg(
        n_valid, count("*").alias("n_listings")
    )
    counts = (
        crawl.runs.select(*RUN_KEY, explode(lit([SINGLE, MULTI])).alias("feed"))
        .join(single_counts.unionByName(multi_counts), feed_key, "left")
        .join(
            crawl.rejects.groupBy(*feed_key).agg(count("*").alias("n_errors")),
            feed_key,
            "left",
        )
        .fillna(0, ["n_valid", "n_listings", "n_errors"])
    )
    return counts.select(
        *feed_key,
        "n_listings",
        "n_errors",
        (col("n_valid") - col("n_listings")).alias("n_repeats"),
        try_divide("n_errors", col("n_valid") + col("n_errors")).alias("error_share"),
    )


def refetch_queue(required_pages: DataFrame, captures: DataFrame) -> DataFrame:
    """Return the required pages whose fetch is missing or failed, with the `reason` and number of attempts."""
    reason = (
        when(isnull("n_attempts"), "never_fetched")
        .when(~col("answered"), "no_answer")
        .when(~col("http_status").eqNullSafe(200), "bad_status")
    )
    with_reason = required_pages.join(
        fetch_outcomes(captures), PAGE_KEY, "left"
    ).select(*PAGE_KEY, reason.alias("reason"), "n_attempts")
    return with_reason.dropna(subset="reason").fillna(0, "n_attempts")


def coverage(crawl: Crawl) -> DataFrame:
    """Compare the number of parsed cards with the result counter's total, for each run that has result pages."""
    card_counts = crawl.result_pages.groupBy(*RUN_KEY, "total", "n_pages").agg(
        count_if("captured").alias("n_captured"),
        F.sum(array_size("cards")).alias("n_advert_cards"),
        F.sum(array_size("investments")).alias("n_investment_cards"),
    )
    link_counts = crawl.cards.groupBy(*RUN_KEY).agg(
        count_distinct("link").alias("n_distinct_links")
    )
    coverage_ratio = (col("n_advert_cards") + col("n_investment_cards")) / col("total")
    return (
        card_counts.join(link_counts, RUN_KEY, "left")
        .fillna(0)
        .withColumn("coverage", coverage_ratio)
    )


def changed_pages(captures: DataFrame) -> DataFrame:
    """Diff the advert pages of each search's two latest runs, returning a `state` per page.

    The HTML is hashed first so that only the digests are shuffled.
    """
    latest_runs = build_calendar(captures, ["search_id"], "crawl_date").filter(
        "age = 0 and ordinal > 0"
    )
    runs = latest_runs.select(
        "search_id",
        col("crawl_date").alias("latest_date"),
        "previous_date",
        explode(array("crawl_date", "previous_date")).alias("crawl_date"),
    )
    advert_captures = captures.filter(
        "kind in ('offer', 'unit') and page_no = 1 and html is not null"
    )
    hashed = advert_captures.select(
        *CAPTURE_COLUMNS, unhex(sha2("html", 256)).alias("digest")
    )
    pages = get_latest_captures(join_lookup(hashed, runs, RUN_KEY, ["capture_id"]))

    is_latest = col("crawl_date") == col("latest_date")
    new_digest = F.max(when(is_latest, col("digest")))
    old_digest = F.max(when(~is_latest, col("digest")))
    state = (
        when(old_digest.isNull(), "new")
        .when(new_digest.isNull(), "gone")
        .when(new_digest == old_digest, "same")
        .otherwise("changed")
    )
    page_states = pages.groupBy(
        "search_id", "kind", "url", "latest_date", "previous_date"
    ).agg(state.alias("state"))
    return page_states.withColumnRenamed("latest_date", "crawl_date")


def label_value_pairs(
    captures: DataFrame, kinds: list[str], portal: Portal
) -> DataFrame:
    """Return one row per label on each page of the given kinds: the capture columns, `pos`, `label` and `value`."""
    pages = parse_pages(
        captures, {kind: label_value_field(portal, kind) for kind in kinds}
    )
    return explode_structs(
        pages.select(*CAPTURE_COLUMNS, coalesce(*kinds).alias("facts")), "facts"
    )


def label_census(pairs: DataFrame) -> DataFrame:
    """Profile each label on offer and unit pages per crawl date, including the column it maps to."""
    label = col("label")
    is_offer = col("kind") == "offer"
    normalized_label = when(is_offer, labels.offer_label(label)).otherwise(
        labels.unit_label(label)
    )
    target_column = when(is_offer, labels.offer_target(label)).otherwise(
        labels.unit_target(label)
    )
    label_stats = pairs.groupBy(
        "crawl_date", "kind", normalized_label.alias("label")
    ).agg(
        count("*").alias("n_pairs"),
        count_distinct("capture_id").alias("n_pages"),
        count_if(isnull("value")).alias("n_null_values"),
        count_distinct("value").alias("n_distinct_values"),
    )
    return label_stats.select(
        *label_stats.columns[:3],
        target_column.alias("feeds_column"),
        *label_stats.columns[3:],
    )


def selector_health(captures: DataFrame, portal: Portal) -> DataFrame:
    """Compute each selector's match rate on successfully fetched pages, per crawl date and page kind."""
    fields_by_kind = {
        kind: {
            name: fields.count(selector)
            for name, selector in portal.selectors(kind).items()
        }
        for kind in DEFAULT_SELECTORS
    }
    match_counts = extract_ok_page_values(captures, fields_by_kind, "mark", "n")
    selector_stats = match_counts.groupBy("crawl_date", "kind", "mark").agg(
        count("*").alias("n_pages"),
        count_if(col("n") > 0).alias("n_matched"),
        F.sum("n").alias("n_elements"),
    )
    previous_share = lag("share").over(
        Window.partitionBy("kind", "mark").orderBy("crawl_date")
    )
    return selector_stats.withColumn(
        "share", col("n_matched") / col("n_pages")
    ).withColumn("previous_share", previous_share)


def investment_turnover(crawl: Crawl) -> DataFrame:
    """Compute, per run and investment, the unit count, price range and units added or removed since the prior run."""
    investment_key = [*RUN_KEY, "investment_url"]
    valid_units = filter_valid_ids(
        crawl.checked_units.filter(isnull("reason"))
    ).withColumn("price", money("price"))
    units = valid_units.groupBy(*investment_key, "id").agg(
        F.min("price").alias("low"), F.max("price").alias("high")
    )
    unit_window = Window.partitionBy("search_id", "investment_url", "id").orderBy(
        "crawl_date"
    )
    stats_by_last_seen = (
        units.withColumn("last_seen", lag("crawl_date").over(unit_window))
        .groupBy(*investment_key, "last_seen")
        .agg(
            count("*").alias("n"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
    )

    runs = build_calendar(crawl.runs, ["search_id"], "crawl_date").select(
        *RUN_KEY, "previous_date"
    )
    investments = crawl.investments.select(*RUN_KEY, col("url").alias("investment_url"))
    inventory = (
        join_lookup(investments, runs, RUN_KEY, ["investment_url"])
        .join(stats_by_last_seen, investment_key, "left")
        .groupBy(*investment_key, "previous_date")
        .agg(
            coalesce(F.sum("n"), lit(0)).alias("n_units"),
            F.sum(
                when(col("last_seen") == col("previous_date"), col("n")).otherwise(0)
            ).alias("n_kept"),
            F.min("low").alias("min_price"),
            F.max("high").alias("max_price"),
        )
    )
    investment_window = Window.partitionBy("search_id", "investment_url").orderBy(
        "crawl_date"
    )
    in_previous_run = lag("crawl_date").over(investment_window) == col("previous_date")
    return inventory.select(
        *investment_key,
        "n_units",
        "min_price",
        "max_price",
        when(in_previous_run, col("n_units") - col("n_kept")).alias("n_new"),
        when(
            in_previous_run, lag("n_units").over(investment_window) - col("n_kept")
        ).alias("n_gone"),
    )
