"""Distinguish adverts that have actually ended from false removals caused by crawl failures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    substring_index,
    when,
)

from flatledger.operators.skew import join_lookup
from flatledger.operators.snapshots import filter_valid_ids
from flatledger.schema import ENDED, MULTI, SINGLE, SNAPSHOT_KEY

_OBSERVATION_KEY = ["snapshot_date", "id"]


def find_ended_adverts(changes: DataFrame) -> DataFrame:
    """Return one row per snapshot and id reported as ended, keeping the minimum link."""
    ended = changes.filter((col("change") == ENDED) & isnotnull("id"))
    return ended.groupBy(*SNAPSHOT_KEY, "id").agg(F.min("link").alias("link"))


def classify_end_causes(
    ended: DataFrame, listings: DataFrame, rejects: DataFrame, refetches: DataFrame
) -> DataFrame:
    """Add a `cause` column, based on the `listings`, `rejects` and unfetched pages of the same crawl.

    The first matching cause is used:

    - `still_listed`: the id is still in the snapshot, e.g. when only its price was removed.
    - `rejected`: the link, ignoring its query string, is among the feed's rejects.
    - `seen_elsewhere`: another search or feed lists the id on the same date.
    - `crawl_gap`: the run is missing a page that could have linked to the advert.
    - `gone`: none of the above apply.
    """
    listed_ids = filter_valid_ids(listings).select(*SNAPSHOT_KEY, "id")
    rejected_pages = rejects.select(
        "search_id", "feed", "crawl_date", _strip_query_string("link")
    ).toDF(*SNAPSHOT_KEY, "page")
    kind = col("kind")
    affected_feeds = when(kind == "search", lit([SINGLE, MULTI])).when(
        kind == "investment", lit([MULTI])
    )
    keys_by_cause = {
        "still_listed": listed_ids,
        "rejected": rejected_pages,
        "seen_elsewhere": listed_ids.select(*_OBSERVATION_KEY),
        "crawl_gap": refetches.select(
            "search_id", explode(affected_feeds), "crawl_date"
        ).toDF(*SNAPSHOT_KEY),
    }
    flagged = ended.withColumn("page", _strip_query_string("link"))
    for cause, cause_keys in keys_by_cause.items():
        lookup = cause_keys.distinct().withColumn(cause, lit(cause))
        flagged = join_lookup(
            flagged, lookup, cause_keys.columns, ["search_id", "id"], "left"
        )
    return flagged.select(
        *SNAPSHOT_KEY,
        "id",
        "link",
        coalesce(*keys_by_cause, lit("gone")).alias("cause")
    )


def _strip_query_string(link: str) -> Column:
    return substring_index(link, "?", 1)
