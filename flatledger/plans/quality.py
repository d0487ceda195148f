"""Jobs that run data quality checks and repairs on scraped data."""

from pyspark.sql import DataFrame, SparkSession

from flatledger.operators import quality
from flatledger.operators.market import latest_adverts
from flatledger.sources.inputs import read_store, read_table


def snapshot_health(
    spark: SparkSession, source: str, look_back: int = 3, collapse_share: float = 0.5
) -> DataFrame:
    """Flag snapshots that would make large numbers of adverts falsely appear to have ended.

    A snapshot is `unfinished` if it was never committed to the manifest, and `collapsed` if its row count is
    below `collapse_share` times the maximum over the previous `look_back` complete snapshots. It is `late` if
    a later snapshot of its series was committed first.
    """
    return quality.snapshot_health(
        *read_store(spark, source), look_back, collapse_share
    )


def field_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile the completeness, parseability and cardinality of every scraped column per feed and week."""
    return quality.field_profile(read_table(spark, source, "listing_snapshots"))


def repeated_ids(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate ids within a snapshot, which cause join fan-out in the diff."""
    return quality.repeated_ids(read_table(spark, source, "listing_snapshots"))


def price_per_m2_check(spark: SparkSession, source: str) -> DataFrame:
    """Find rows whose scraped price per square metre differs from price / area by more than 1 zł."""
    return quality.contradicting_rates(read_table(spark, source, "listing_snapshots"))


def address_repair(spark: SparkSession, source: str) -> DataFrame:
    """Repair each advert's latest address.

    Addresses are split from the right, so a short address has its street in a higher-level column; that street
    is `moved` back. A missing district is then `filled` with the most frequent district on the same street.
    """
    return quality.repair_addresses(latest_adverts(*read_store(spark, source)))
