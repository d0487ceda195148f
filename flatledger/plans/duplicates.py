"""Jobs that detect overlapping searches, near-duplicate titles and duplicate adverts for the same flat."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from flatledger.operators import overlap
from flatledger.operators.market import latest_adverts
from flatledger.operators.same_flat import same_flat_clusters
from flatledger.operators.similar_titles import find_similar_titles
from flatledger.operators.snapshots import (
    latest_snapshots,
    read_snapshot_rows,
    filter_valid_ids,
)
from flatledger.sources.inputs import read_store


def search_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Find searches whose latest snapshots share adverts, so that redundant crawls can be merged."""
    stored_rows, manifest = read_store(spark, source)
    return overlap.search_overlap(
        filter_valid_ids(read_snapshot_rows(stored_rows, latest_snapshots(manifest)))
    )


def near_duplicate_adverts(
    spark: SparkSession, source: str, threshold: float = 0.8
) -> DataFrame:
    """Find all advert pairs in a district with near-duplicate titles, e.g. one flat offered by several sellers.

    Uses the Jaccard similarity of the titles' word sets, ignoring case, punctuation and word order.
    """
    return find_similar_titles(latest_adverts(*read_store(spark, source)), threshold)


def property_clusters(
    spark: SparkSession,
    source: str,
    area_gap: Decimal = Decimal("0.5"),
    price_gap_percent: int = 3,
) -> DataFrame:
    """Cluster adverts that likely describe the same flat, across all sellers, searches and weeks.

    Adverts match if they have the same city, street, rooms and floor and are within the area and price
    tolerances. Each cluster is a connected component of the match graph.
    """
    return same_flat_clusters(
        latest_adverts(*read_store(spark, source)), area_gap, price_gap_percent
    )
