"""Build the market table: all searches and both feeds deduplicated to one typed row per advert and date.

When an advert has several listings on a date, all values come from one of them. Listings with a parseable price
take priority, then those from the single feed, then the one with the lowest `search_id`.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    desc,
    isnull,
    lit,
    split,
    try_element_at,
)

from flatledger.functions.text import place_slug, strip
from flatledger.functions.urls import first_param
from flatledger.functions.values import money, rate, typed_column, parse_integer
from flatledger.operators.skew import first_per_key, salted_join
from flatledger.operators.snapshots import (
    complete_snapshots,
    read_snapshot_listings,
    read_snapshot_rows,
    single_feed_first_order,
    filter_valid_ids,
)
from flatledger.schema import ADDRESS_LEVELS, CITY_KEY, LISTING_COLUMNS, SNAPSHOT_KEY
from flatledger.scratch import materialize_with_stats

_VALUE_COLUMNS = [
    "price",
    "area",
    "rate",
    "rooms",
    "floor",
    "elevator",
    *ADDRESS_LEVELS,
    "title",
    "link",
]


def cast_listing_columns(df: DataFrame) -> DataFrame:
    """Cast each listing column to its target type, leaving other columns unchanged."""
    return df.select(
        *(
            typed_column(name) if name in LISTING_COLUMNS else name
            for name in df.columns
        )
    )


def filter_by_location_and_price(
    df: DataFrame, price_cap: int, province: str, city: str
) -> DataFrame:
    """Return the unmodified rows in the given province and city with a price of at most `price_cap` PLN."""
    # Prefilter with `contains`, which can be pushed down to the scan to skip row groups; `strip` cannot.
    prefiltered = df.filter(
        col("city").contains(city) & col("province").contains(province)
    )
    return prefiltered.filter(
        (strip("city") == city)
        & (strip("province") == province)
        & (money("price") <= price_cap)
    )


def build_market(stored: DataFrame, manifest: DataFrame) -> DataFrame:
    """Deduplicate listings to one row per snapshot date and id."""
    return _deduplicate_listings(stored, manifest, ["id", "snapshot_date"], [])


def build_market_with_search_counts(
    stored: DataFrame, manifest: DataFrame
) -> DataFrame:
    """Build the market table with `n_searches`, the number of searches that list the advert on that date."""
    join_key = ["id", "snapshot_date"]
    search_counts = (
        advert_observations(stored, manifest)
        .groupBy(*join_key)
        .agg(count_distinct("search_id").alias("n_searches"))
    )
    adverts = build_market(stored, manifest).join(search_counts, join_key)
    return adverts.select(
        "snapshot_date", "id", "search_id", "feed", "n_searches", *_VALUE_COLUMNS
    )


def latest_adverts(stored: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return the latest market row for each id."""
    return _deduplicate_listings(stored, manifest, ["id"], [desc("snapshot_date")])


def advert_observations(stored: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return the market's ids and dates without deduplicating. Cheaper than `build_market` if no values are needed."""
    return filter_valid_ids(
        read_snapshot_rows(stored, complete_snapshots(manifest))
    ).select("search_id", "snapshot_date", "id")


def market_dates(stored: DataFrame, manifest: DataFrame) -> list[date]:
    """Return the market's distinct snapshot dates in ascending order."""
    nonempty_snapshots = (
        filter_valid_ids(stored)
        .select(*SNAPSHOT_KEY)
        .distinct()
        .join(complete_snapshots(manifest), SNAPSHOT_KEY)
    )
    return sorted(nonempty_snapshots.agg(collect_set("snapshot_date")).first()[0])


def filter_to_latest_date(
    stored: DataFrame, manifest: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Filter `stored` and `manifest` to the latest market date. Earlier dates' files are not read, even to find it."""
    for day in sorted(
        manifest.agg(collect_set("snapshot_date")).first()[0], reverse=True
    ):
        day_rows, day_manifest = (
            table.filter(col("snapshot_date") == day) for table in (stored, manifest)
        )
        if not advert_observations(day_rows, day_manifest).isEmpty():
            return day_rows, day_manifest
    return stored.limit(0), manifest.limit(0)


def match_searches(
    searches: DataFrame, adverts: DataFrame, own_results: DataFrame
) -> DataFrame:
    """Join each search to the adverts in its city and within its price cap, flagging those in `own_results`."""
    path_segments = split("path", "/")
    criteria = searches.select(
        "search_id",
        try_element_at(path_segments, lit(-2)).alias("province"),
        try_element_at(path_segments, lit(-1)).alias("city"),
        parse_integer(first_param("params", "priceMax"), 12, "bigint").alias("cap"),
    )
    candidates = adverts.select(
        "id", "price", "link", *(place_slug(name).alias(name) for name in CITY_KEY)
    )
    matches = salted_join(
        materialize_with_stats(candidates), criteria, CITY_KEY, ["id"]
    ).filter("cap is null or price <= cap")
    own_result_ids = own_results.select(
        "search_id", "id", lit(True).alias("in_own_results")
    ).distinct()
    flagged = matches.join(own_result_ids, ["search_id", "id"], "left").fillna(
        False, "in_own_results"
    )
    return flagged.select("search_id", "id", "price", "link", "in_own_results")


def _deduplicate_listings(
    stored: DataFrame, manifest: DataFrame, key: list[str], order_by: list[Column]
) -> DataFrame:
    # Parse price and area before deduplicating; otherwise every filter on the rate would parse them again.
    amount_columns = ["price", "area"]
    listings = read_snapshot_listings(stored, complete_snapshots(manifest)).withColumns(
        {name: typed_column(name) for name in amount_columns}
    )
    deduplicated = first_per_key(
        listings,
        key,
        [*order_by, isnull("price"), single_feed_first_order(), "search_id"],
    )
    with_rate = deduplicated.withColumn("rate", rate(col("price"), col("area")))
    value_columns = [
        name if name in amount_columns else typed_column(name)
        for name in _VALUE_COLUMNS
    ]
    return with_rate.select("snapshot_date", "id", "search_id", "feed", *value_columns)
