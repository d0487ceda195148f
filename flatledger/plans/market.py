"""Jobs that consolidate, filter and aggregate market data. A rate is a price per square metre."""

from pyspark.sql import DataFrame, SparkSession

from flatledger.operators import prices, sketches
from flatledger.operators.market import (
    filter_by_location_and_price,
    build_market,
    build_market_with_search_counts,
    match_searches,
    filter_to_latest_date,
    advert_observations,
    cast_listing_columns,
)
from flatledger.portal import DEFAULT_PRICE_CAP
from flatledger.scratch import resolve_output_dir
from flatledger.sources.files import write_table
from flatledger.sources.inputs import read_store, read_table


def typed_listings(spark: SparkSession, source: str) -> DataFrame:
    """Parse the scraped strings of every stored row into numbers, booleans and normalized place names.

    Values that do not match the portal's usual format, such as a price in euros or in words, become null.
    """
    return cast_listing_columns(read_table(spark, source, "listing_snapshots"))


def filter_listings(
    spark: SparkSession,
    source: str,
    price_cap: int = DEFAULT_PRICE_CAP,
    province: str = "źrelańskie",
    city: str = "Źrelogród",
) -> DataFrame:
    """Filter stored rows to those in a city priced at or below `price_cap`, as the portal's own search does."""
    return filter_by_location_and_price(
        read_table(spark, source, "listing_snapshots"), price_cap, province, city
    )


def market_listings(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Consolidate all searches and both feeds into one typed row per advert and week.

    Writes `market`, partitioned by `snapshot_date`.
    """
    adverts = build_market_with_search_counts(*read_store(spark, source))
    return write_table(
        adverts, f"{resolve_output_dir(spark, output)}/market", ["snapshot_date"]
    )


def search_matches(spark: SparkSession, source: str) -> DataFrame:
    """Apply each search's location and price cap to the whole current market to find adverts its crawl missed."""
    latest_store = filter_to_latest_date(*read_store(spark, source))
    return match_searches(
        read_table(spark, source, "searches"),
        build_market(*latest_store),
        advert_observations(*latest_store),
    )


def location_price_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Roll up weekly supply and asking prices by district, city, province and overall, with exact medians."""
    return prices.location_rollup(build_market(*read_store(spark, source)))


def city_price_trend(spark: SparkSession, source: str) -> DataFrame:
    """Track each city's exact median rate week over week and over four weeks."""
    return prices.city_trend(build_market(*read_store(spark, source)))


def matched_price_index(spark: SparkSession, source: str) -> DataFrame:
    """Compute a chained price index per city from adverts listed on consecutive dates, controlling for listing mix."""
    return prices.matched_index(build_market(*read_store(spark, source)))


def repeat_price_index(spark: SparkSession, source: str) -> DataFrame:
    """Fit a weekly repeat-sales price index per province to all repeat observations of adverts, including across gaps.

    The index is 100 on the first date, and null on dates that no chain of adverts connects to it.
    """
    return prices.repeat_sales_index(build_market(*read_store(spark, source)))


def district_bargains(
    spark: SparkSession, source: str, per_district: int = 10
) -> DataFrame:
    """List each district's current adverts with the lowest rates, compared with the district median."""
    return prices.find_bargains(
        build_market(*filter_to_latest_date(*read_store(spark, source))), per_district
    )


def comparable_listings(
    spark: SparkSession, source: str, per_advert: int = 5
) -> DataFrame:
    """Find each current advert's closest comparables: same district, same number of rooms, nearest in area."""
    return prices.find_comparables(
        build_market(*filter_to_latest_date(*read_store(spark, source))), per_advert
    )


def approx_price_quantiles(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Estimate monthly price percentiles per province from weekly sketches, which are written to `price_sketches`."""
    weekly_sketches = sketches.weekly_price_sketches(
        build_market(*read_store(spark, source))
    )
    stored_sketches = write_table(
        weekly_sketches, f"{resolve_output_dir(spark, output)}/price_sketches"
    )
    return sketches.monthly_quantiles(stored_sketches, [10, 25, 50, 75, 90])


def approx_distinct_adverts(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct advert counts per province and month, and overall, from weekly sketches in `id_sketches`."""
    weekly_sketches = sketches.weekly_id_sketches(
        read_table(spark, source, "listing_snapshots")
    )
    return sketches.estimate_distinct_adverts(
        write_table(weekly_sketches, f"{resolve_output_dir(spark, output)}/id_sketches")
    )
