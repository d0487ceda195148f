"""Jobs that track the lifecycle of adverts across weekly snapshots."""

from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from flatledger.operators import lifecycle
from flatledger.operators.lifecycle import ADVERT_KEY
from flatledger.operators.skew import broadcast_if_small, join_lookup
from flatledger.operators.snapshots import (
    build_calendar,
    complete_snapshots,
    latest_snapshots,
    read_snapshot_listings,
    read_snapshot_rows,
    filter_valid_ids,
)
from flatledger.schema import SERIES_KEY, SNAPSHOT_KEY, SNAPSHOT_SCHEMA
from flatledger.scratch import (
    materialize_with_stats,
    materialize_with_dates,
    resolve_output_dir,
)
from flatledger.sources.batches import AppendTable, ReplaceTable
from flatledger.sources.inputs import read_store

_ADVERT_SCHEMA = "search_id bigint, feed string, id string"
REGISTER_SCHEMA = (
    f"{_ADVERT_SCHEMA}, first_seen date, last_seen date, n_snapshots bigint, active boolean, "
    "price string, title string, link string"
)
HISTORY_SCHEMA = f"{_ADVERT_SCHEMA}, version int, price string, valid_from date, valid_to date, n_snapshots bigint"


def listing_register_merge(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    through: date | None = None,
    dates_per_merge: int = 8,
) -> DataFrame:
    """Incrementally update `register`: every advert ever listed, with its latest values and active flag.

    Merges unprocessed complete snapshots up to `through` in batches of `dates_per_merge` dates, so that an
    interruption loses at most one batch. A snapshot is never merged twice, and each merge upserts only the
    adverts that are listed in its snapshots or have just ended.
    """
    stored_rows, manifest = read_store(spark, source)
    register = ReplaceTable(
        spark,
        f"{resolve_output_dir(spark, output)}/register",
        REGISTER_SCHEMA,
        ADVERT_KEY,
        ["id"],
    )
    for batch_id, merged_snapshots, new_snapshots in _pending_merges(
        register, manifest, through, dates_per_merge
    ):
        latest = latest_snapshots(merged_snapshots.unionByName(new_snapshots))
        existing_rows = register.read()
        listings = read_snapshot_listings(stored_rows, new_snapshots)
        active_rows = join_lookup(
            existing_rows.filter("active"),
            new_snapshots.select(*SERIES_KEY).distinct(),
            SERIES_KEY,
            ["id"],
            "left_semi",
        )
        affected_keys, affected_rows = _affected_adverts(
            existing_rows, active_rows, listings
        )
        register.replace(
            affected_keys,
            lifecycle.merge_into_register(affected_rows, listings, latest),
            batch_id,
        )
    return register.tidy().read()


def price_history(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    through: date | None = None,
    dates_per_merge: int = 8,
) -> DataFrame:
    """Incrementally update `price_history`: each advert's price as SCD Type 2 intervals [`valid_from`, `valid_to`).

    Applies unprocessed complete snapshots up to `through` in batches of `dates_per_merge` dates. A late-arriving
    snapshot, committed after a later one was applied, triggers a rebuild of its series. Adverts whose intervals
    are unchanged are not rewritten.
    """
    stored_rows, manifest = read_store(spark, source)
    history = ReplaceTable(
        spark,
        f"{resolve_output_dir(spark, output)}/price_history",
        HISTORY_SCHEMA,
        ADVERT_KEY,
        ["version"],
    )
    for batch_id, merged_snapshots, new_snapshots in _pending_merges(
        history, manifest, through, dates_per_merge
    ):
        resume_points = materialize_with_stats(
            new_snapshots.groupBy(*SERIES_KEY)
            .agg(F.min("snapshot_date").alias("resumed_on"))
            .join(latest_snapshots(merged_snapshots), SERIES_KEY, "left")
            .select(
                *SERIES_KEY,
                "resumed_on",
                (col("snapshot_date") > col("resumed_on")).alias("starts_over"),
            )
        )
        calendar = build_calendar(merged_snapshots.unionByName(new_snapshots)).join(
            resume_points.rows, SERIES_KEY
        )
        snapshots_to_apply = calendar.filter(
            "starts_over or snapshot_date >= resumed_on"
        ).select(*SNAPSHOT_KEY, "next_date")
        existing_rows = join_lookup(history.read(), resume_points, SERIES_KEY, ["id"])
        listings = read_snapshot_listings(stored_rows, snapshots_to_apply)
        affected_keys, affected_rows = _affected_adverts(
            existing_rows,
            existing_rows.filter("starts_over or valid_to is null"),
            listings,
        )
        retained_rows = affected_rows.filter("starts_over is not true").drop(
            "starts_over"
        )
        history.replace(
            affected_keys,
            lifecycle.extend_price_history(retained_rows, listings),
            batch_id,
        )
    return history.tidy().read()


def _affected_adverts(
    existing_rows: DataFrame, open_rows: DataFrame, listings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the keys of the adverts a merge can change (those still open or listed) and their existing rows."""
    affected_keys = materialize_with_stats(
        open_rows.select(*ADVERT_KEY).union(listings.select(*ADVERT_KEY)).distinct()
    )
    return affected_keys.rows, existing_rows.join(
        broadcast_if_small(affected_keys), ADVERT_KEY, "left_semi"
    )


def _pending_merges(
    table: AppendTable, manifest: DataFrame, through: date | None, dates_per_merge: int
) -> Iterator[tuple[int, DataFrame, DataFrame]]:
    """Yield (batch id, previously merged snapshots, new snapshots) for each pending merge into `table`.

    Each merge's snapshots go to a write-ahead log first, so a resumed merge processes exactly the same ones.
    """
    merge_log = AppendTable(table.spark, f"{table.path}_merges", SNAPSHOT_SCHEMA)
    eligible_snapshots = (
        manifest.filter(col("snapshot_date") <= through) if through else manifest
    )
    new_snapshots = complete_snapshots(eligible_snapshots).join(
        merge_log.read(), SNAPSHOT_KEY, "left_anti"
    )
    unlogged_snapshots, dates = materialize_with_dates(new_snapshots, "snapshot_date")
    for start in range(0, len(dates), dates_per_merge):
        merge_log.append(
            unlogged_snapshots.rows.filter(
                col("snapshot_date").isin(dates[start : start + dates_per_merge])
            )
        )
    for batch_id in range(table.next_batch(), merge_log.next_batch()):
        yield batch_id, merge_log.read(before=batch_id), merge_log.read_batches(
            [batch_id]
        ).drop("batch")


def listing_spells(spark: SparkSession, source: str) -> DataFrame:
    """Compute each advert's spells (continuous listing periods) in a series, with first and last asking price.

    A week without a complete snapshot does not end a spell. `from_start` marks spells that were already
    in progress when the series began, whose true duration is therefore unknown.
    """
    stored_rows, manifest = read_store(spark, source)
    return lifecycle.build_spells(
        read_snapshot_listings(stored_rows, build_calendar(manifest))
    )


def time_on_market_curve(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each feed's survival curve: the fraction of adverts still listed after a given number of days.

    Only spells with an observed start are included; those still open are treated as right-censored.
    """
    return lifecycle.survival_curve(
        listing_spells(spark, source).filter("not from_start")
    )


def relistings(spark: SparkSession, source: str) -> DataFrame:
    """Detect adverts that end and are immediately relisted under a new id, with the same link slug and price."""
    stored_rows, manifest = read_store(spark, source)
    return lifecycle.detect_relistings(
        read_snapshot_listings(stored_rows, build_calendar(manifest))
    )


def relisting_chains(spark: SparkSession, source: str) -> DataFrame:
    """Link adverts across any number of relistings to measure a flat's total time on the market.

    Each chain is identified by its earliest listed id.
    """
    stored_rows, manifest = read_store(spark, source)
    observations = filter_valid_ids(
        read_snapshot_rows(stored_rows, complete_snapshots(manifest))
    )
    return lifecycle.relisting_chains(relistings(spark, source), observations)
