"""Jobs that monitor crawl health and changes to the portal."""

from pyspark.sql import DataFrame, SparkSession

from flatledger.operators import monitoring
from flatledger.operators.crawl import ALL_PARTS, MULTI_PARTS
from flatledger.plans.crawl import open_crawl
from flatledger.portal import DEFAULT_PORTAL, Portal
from flatledger.scratch import resolve_output_dir
from flatledger.sources.files import write_table
from flatledger.sources.inputs import read_table


def run_summary(
    spark: SparkSession, source: str, portal: Portal = DEFAULT_PORTAL
) -> DataFrame:
    """Report per run and feed how many listings were kept, rejected and dropped as duplicates."""
    return monitoring.run_summary(open_crawl(spark, source, ALL_PARTS, portal))


def refetch_queue(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    portal: Portal = DEFAULT_PORTAL,
) -> DataFrame:
    """List each run's required pages that were never fetched, got no response or returned a bad response.

    Overwrites `refetch_queue`, which the fetcher uses to resume a partially failed crawl.
    """
    crawl = open_crawl(spark, source, ["search", "cards", "investment"], portal)
    queue = monitoring.refetch_queue(
        crawl.needed_pages, read_table(spark, source, "captures")
    )
    return write_table(queue, f"{resolve_output_dir(spark, output)}/refetch_queue")


def crawl_coverage(
    spark: SparkSession, source: str, portal: Portal = DEFAULT_PORTAL
) -> DataFrame:
    """Compare the result count reported by the portal with the number of cards each run actually captured."""
    return monitoring.coverage(open_crawl(spark, source, ["search", "cards"], portal))


def changed_pages(spark: SparkSession, source: str) -> DataFrame:
    """Classify advert pages as new, removed, changed or unchanged since each search's previous run."""
    return monitoring.changed_pages(read_table(spark, source, "captures"))


def investment_turnover(
    spark: SparkSession, source: str, portal: Portal = DEFAULT_PORTAL
) -> DataFrame:
    """Report each investment's unit count and price range, and the units added and removed since the previous run.

    The added and removed counts are null if the previous run did not list the investment.
    """
    return monitoring.investment_turnover(
        open_crawl(spark, source, MULTI_PARTS, portal)
    )


def label_value_pairs(
    spark: SparkSession, source: str, portal: Portal = DEFAULT_PORTAL
) -> DataFrame:
    """Extract all label-value pairs from search, offer and unit pages in long format, even those snapshots ignore."""
    pairs = monitoring.label_value_pairs(
        read_table(spark, source, "captures"), ["search", "offer", "unit"], portal
    )
    return pairs.select("capture_id", "pos", "kind", "label", "value")


def label_census(
    spark: SparkSession, source: str, portal: Portal = DEFAULT_PORTAL
) -> DataFrame:
    """List the labels on advert pages and the column each maps to, to reveal unmapped or incorrectly mapped ones."""
    captures = read_table(spark, source, "captures")
    return monitoring.label_census(
        monitoring.label_value_pairs(captures, ["offer", "unit"], portal)
    )


def selector_health(
    spark: SparkSession, source: str, portal: Portal = DEFAULT_PORTAL
) -> DataFrame:
    """Track the fraction of pages that each selector matches per crawl, to detect layout changes."""
    return monitoring.selector_health(read_table(spark, source, "captures"), portal)
