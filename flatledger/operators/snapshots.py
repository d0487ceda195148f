"""Queries on the snapshot store: snapshot completeness, ordering and listings.

A series is one feed of one search; a snapshot is a series on one date. A snapshot is complete once it is recorded
in the manifest, even if it has no rows. Its listing for an id is the first row with that id.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_set,
    datediff,
    get,
    lit,
    posexplode,
    sort_array,
    when,
)

from flatledger.functions.text import strip
from flatledger.operators.skew import (
    can_broadcast,
    bitmap_prefilter,
    first_per_key,
    join_lookup,
)
from flatledger.schema import SERIES_KEY, SINGLE, SNAPSHOT_KEY
from flatledger.scratch import materialize_with_dates


def build_calendar(
    manifest: DataFrame,
    series_key: list[str] = SERIES_KEY,
    date_col: str = "snapshot_date",
) -> DataFrame:
    """Return one row per distinct series and date, with the adjacent `previous_date` and `next_date`.

    `ordinal` is the 0-based index from the series' first date, and `age` is the 0-based index from its latest.
    """
    series_dates = manifest.groupBy(*series_key).agg(
        sort_array(collect_set(date_col)).alias("dates")
    )
    exploded = series_dates.select("*", posexplode("dates").alias("ordinal", date_col))
    ordinal = col("ordinal")
    return exploded.select(
        *series_key,
        date_col,
        get("dates", ordinal - 1).alias("previous_date"),
        get("dates", ordinal + 1).alias("next_date"),
        ordinal,
        (array_size("dates") - 1 - ordinal).alias("age"),
    )


def consecutive_comparisons(
    manifest: DataFrame, series_key: list[str] = SERIES_KEY
) -> DataFrame:
    """Return every snapshot that has a predecessor in its series, with the predecessor's date as `previous_date`."""
    return (
        build_calendar(manifest, series_key)
        .filter("ordinal > 0")
        .select(*series_key, "snapshot_date", "previous_date")
    )


def latest_comparisons(manifest: DataFrame) -> DataFrame:
    """Return each series' latest snapshot, if it has a predecessor, with the predecessor's date as `previous_date`."""
    return (
        build_calendar(manifest)
        .filter("age = 0 and ordinal > 0")
        .select(*SNAPSHOT_KEY, "previous_date")
    )


def latest_snapshots(manifest: DataFrame) -> DataFrame:
    """Return the latest snapshot in the manifest for each series."""
    return manifest.groupBy(*SERIES_KEY).agg(
        F.max("snapshot_date").alias("snapshot_date")
    )


def complete_snapshots(manifest: DataFrame) -> DataFrame:
    return manifest.select(*SNAPSHOT_KEY).distinct()


def snapshot_states(
    stored_rows: DataFrame, manifest: DataFrame, grace_days: int
) -> DataFrame:
    """Return every snapshot in the store or manifest, with its manifest entry count (`n_announcements`) and `state`.

    The state is `kept` if the snapshot is complete, `abandoned` if its series has a complete snapshot at least
    `grace_days` later, and `pending` otherwise.
    """
    entries = stored_rows.select(*SNAPSHOT_KEY, lit(0).alias("n")).union(
        manifest.select(*SNAPSHOT_KEY, lit(1))
    )
    snapshots = entries.groupBy(*SNAPSHOT_KEY).agg(F.sum("n").alias("n_announcements"))
    is_complete = col("n_announcements") > 0
    latest_date = F.max(when(is_complete, col("snapshot_date"))).over(
        Window.partitionBy(*SERIES_KEY)
    )
    state = when(is_complete, "kept").when(
        datediff(latest_date, "snapshot_date") >= grace_days, "abandoned"
    )
    return snapshots.withColumn("state", state.otherwise("pending"))


def read_snapshot_rows(stored_rows: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the stored rows of the given distinct snapshots, with any extra columns from `snapshots`.

    Other dates are pruned from the scan. A date that only a few series need, such as the last date of a
    discontinued search, is scanned, but few of its rows are shuffled.
    """
    requested, dates = materialize_with_dates(snapshots, "snapshot_date")
    rows = stored_rows.filter(col("snapshot_date").isin(dates))
    if not can_broadcast(requested):
        rows = bitmap_prefilter(
            rows, requested.rows, SERIES_KEY, "snapshot_date", len(dates)
        )
    return join_lookup(rows, requested, SNAPSHOT_KEY, ["line_no"])


def filter_valid_ids(rows: DataFrame) -> DataFrame:
    """Strip whitespace from ids and drop rows whose id is blank."""
    return rows.withColumn("id", strip("id")).filter(col("id") != "")


def read_snapshot_listings(stored_rows: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Like `read_snapshot_rows`, but deduplicated to one row per snapshot and stripped, non-blank id."""
    return first_per_key(
        filter_valid_ids(read_snapshot_rows(stored_rows, snapshots)),
        ["id", *SNAPSHOT_KEY],
        ["line_no"],
    )


def advert_history_window() -> WindowSpec:
    """Return a date-ordered window per id and series. It has at most one row per date, so it cannot be skewed."""
    return Window.partitionBy("id", *SERIES_KEY).orderBy("snapshot_date")


def single_feed_first_order() -> Column:
    """Return a sort key that orders the single feed before the multi feed."""
    return col("feed") != SINGLE
