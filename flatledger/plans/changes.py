"""Jobs that compare stored snapshots. See `operators.diff` for the comparison rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, get, grouping_id, isnull, lit

from flatledger.operators import edits
from flatledger.operators.diff import diff_stored
from flatledger.operators.quality import snapshot_health
from flatledger.operators.snapshots import (
    build_calendar,
    consecutive_comparisons,
    latest_comparisons,
    read_snapshot_listings,
)
from flatledger.schema import ADDED, COMPARISON_KEY, ENDED, REPRICED, SNAPSHOT_KEY
from flatledger.scratch import materialize, resolve_output_dir
from flatledger.sources.files import write_table
from flatledger.sources.inputs import read_store


def snapshot_diff(spark: SparkSession, source: str) -> DataFrame:
    """Find the adverts added, ended or repriced between the two latest complete snapshots of each series."""
    stored_rows, manifest = read_store(spark, source)
    return diff_stored(stored_rows, latest_comparisons(manifest))


def aligned_snapshots(spark: SparkSession, source: str) -> DataFrame:
    """Join each series' two latest complete snapshots side by side, to inspect the full rows behind a change.

    Duplicate ids produce every combination of rows, and rows with a blank id are left unmatched. Columns are
    suffixed with `_new` and `_old`; `line_no` is null for a side that has no row.
    """
    stored_rows, manifest = read_store(spark, source)
    return edits.align_listings(stored_rows, latest_comparisons(manifest))


def diff_history(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Backfill the change log by comparing every complete snapshot with the previous one in its series.

    Overwrites `change_history`, partitioned by feed and date.
    """
    stored_rows, manifest = read_store(spark, source)
    changes = diff_stored(stored_rows, consecutive_comparisons(manifest))
    return write_table(
        changes,
        f"{resolve_output_dir(spark, output)}/change_history",
        ["feed", "snapshot_date"],
    )


def guarded_diff(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build the change log, skipping `collapsed` snapshots so that a failed scrape does not mark adverts as ended.

    `n_skipped` counts the snapshots skipped between the two dates; they are written to `skipped_snapshots`.
    """
    stored_rows, manifest = read_store(spark, source)
    health = materialize(snapshot_health(stored_rows, manifest))
    skipped = health.filter("status = 'collapsed'").select(
        *SNAPSHOT_KEY, "n_rows", "usual_rows"
    )
    write_table(skipped, f"{resolve_output_dir(spark, output)}/skipped_snapshots")
    return diff_stored(stored_rows, edits.healthy_comparisons(health))


def weekly_change_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count added, ended and repriced adverts per series and week, with totals per feed and per week.

    `n_priceless` counts the price changes that are reported only because both prices are missing.
    """
    stored_rows, manifest = read_store(spark, source)
    comparisons = consecutive_comparisons(manifest)
    changes = diff_stored(stored_rows, comparisons).select(
        *COMPARISON_KEY, "change", "price"
    )
    change_type = col("change")
    counts = (
        changes.unionByName(comparisons, allowMissingColumns=True)
        .rollup("snapshot_date", "feed", "search_id")
        .agg(
            get(lit(["series", "feed", None, "date"]), grouping_id().cast("int")).alias(
                "level"
            ),
            count_if(change_type == ADDED).alias("n_added"),
            count_if(change_type == ENDED).alias("n_ended"),
            count_if(change_type == REPRICED).alias("n_price_changes"),
            count_if((change_type == REPRICED) & isnull("price")).alias("n_priceless"),
        )
    )
    return counts.dropna(subset="level").select("level", *counts.drop("level").columns)


def reconcile_feeds(spark: SparkSession, source: str) -> DataFrame:
    """Diff the combined feeds of each search, so that an advert moving between feeds is not reported as a change.

    Only dates on which both feeds are complete are used. `old_feeds` and `new_feeds` show which feeds contained the id.
    """
    return edits.reconcile_feeds(*read_store(spark, source))


def field_changes(spark: SparkSession, source: str) -> DataFrame:
    """Report every changed field of the adverts that stay listed from one complete snapshot to the next."""
    stored_rows, manifest = read_store(spark, source)
    return edits.field_changes(
        read_snapshot_listings(
            stored_rows, build_calendar(manifest).select(*COMPARISON_KEY)
        )
    )


def price_moves(spark: SparkSession, source: str) -> DataFrame:
    """Report price decreases and increases, largest decrease first per snapshot, ignoring formatting-only changes."""
    stored_rows, manifest = read_store(spark, source)
    return edits.price_changes(
        read_snapshot_listings(
            stored_rows, build_calendar(manifest).select(*COMPARISON_KEY)
        )
    )
