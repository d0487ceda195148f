"""Track adverts across snapshots: time on the market, relistings under new ids and price history.

Throughout this module, `listings` is `read_snapshot_listings(stored, build_calendar(manifest))`: one row per
snapshot and id, with the snapshot's position in its series.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    product,
    row_number,
    struct,
    when,
)

from flatledger.functions.urls import advert_slug
from flatledger.functions.values import money
from flatledger.operators.components import connected_components
from flatledger.operators.skew import join_lookup, add_group_row_number
from flatledger.operators.snapshots import advert_history_window
from flatledger.schema import SERIES_KEY, SNAPSHOT_KEY
from flatledger.scratch import materialize

ADVERT_KEY = [*SERIES_KEY, "id"]


def build_spells(listings: DataFrame) -> DataFrame:
    """Return one row per spell: a maximal run of consecutive complete snapshots that list an id."""
    spell_id = col("ordinal") - row_number().over(advert_history_window())
    spells = (
        listings.withColumn("spell", spell_id)
        .groupBy(*ADVERT_KEY, "spell")
        .agg(
            F.min("snapshot_date").alias("first_date"),
            F.max("snapshot_date").alias("last_date"),
            max_by("next_date", "ordinal").alias("ended_on"),
            count("*").alias("n_snapshots"),
            (F.min("ordinal") == 0).alias("from_start"),
            money(min_by("price", "ordinal")).alias("first_price"),
            money(max_by("price", "ordinal")).alias("last_price"),
        )
    )
    days = datediff(coalesce("ended_on", "last_date"), "first_date").alias("days")
    date_columns = ["first_date", "last_date", "ended_on"]
    return spells.select(
        *ADVERT_KEY,
        *date_columns,
        "n_snapshots",
        days,
        "from_start",
        "first_price",
        "last_price"
    )


def survival_curve(observed_spells: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier estimate per feed. The windows run over distinct durations, not individual spells."""
    durations = observed_spells.groupBy("feed", "days").agg(
        count("ended_on").alias("n_ended"), count_if(isnull("ended_on")).alias("n_open")
    )
    feed_window = Window.partitionBy("feed")
    at_risk = F.sum(col("n_ended") + col("n_open")).over(
        feed_window.orderBy(desc("days"))
    )
    curve = durations.select(
        "feed", "days", at_risk.alias("at_risk"), "n_ended", "n_open"
    )
    return curve.withColumn(
        "survival",
        product(1 - col("n_ended") / col("at_risk")).over(feed_window.orderBy("days")),
    )


def detect_relistings(listings: DataFrame) -> DataFrame:
    """Match ids removed from a series to ids added on the same date with the same slug and price.

    Within each group, the n-th removed id is paired with the n-th added id, so even a large group produces no
    more pairs than it has rows.
    """
    ordinal = col("ordinal")
    advert_window = advert_history_window()
    is_added = (ordinal > 0) & ~lag(ordinal).over(advert_window).eqNullSafe(ordinal - 1)
    is_removed = (col("age") > 0) & ~lead(ordinal).over(advert_window).eqNullSafe(
        ordinal + 1
    )
    # The same listing can be the new id of a pair on its own snapshot date and the old id of a pair on the next.
    with_event_dates = listings.withColumns(
        {
            "new_id": when(is_added, col("snapshot_date")),
            "old_id": when(is_removed, col("next_date")),
        }
    )
    events = (
        with_event_dates.unpivot(
            [*ADVERT_KEY, "price", "link"],
            ["new_id", "old_id"],
            "role",
            "snapshot_date",
        )
        .filter("snapshot_date is not null and price != ''")
        .select(*SNAPSHOT_KEY, advert_slug("link").alias("slug"), "price", "role", "id")
        .dropna(subset="slug")
    )
    match_key = [*SNAPSHOT_KEY, "slug", "price"]
    pairs = (
        add_group_row_number(events, [*match_key, "role"], ["id"], "nth")
        .groupBy(*match_key, "nth")
        .agg(
            *(
                F.max(when(col("role") == role, col("id"))).alias(role)
                for role in ("new_id", "old_id")
            )
        )
    )
    return pairs.dropna(subset=["new_id", "old_id"]).select(
        *SNAPSHOT_KEY, "new_id", "old_id", "slug", "price"
    )


def relisting_chains(relistings: DataFrame, observations: DataFrame) -> DataFrame:
    """Return one row per relisted id with its chain, i.e. its connected component in the relisting graph.

    `observations` must have a row for every date on which a series lists an id.
    """
    endpoints = [
        struct(*SERIES_KEY, col(name).alias("id")) for name in ("old_id", "new_id")
    ]
    members = connected_components(relistings.select(*endpoints).toDF("a", "b")).select(
        "node.*", "component"
    )
    date_ranges = materialize(
        join_lookup(observations, members, ADVERT_KEY, ["snapshot_date", "line_no"])
        .groupBy(*ADVERT_KEY, "component")
        .agg(
            F.min("snapshot_date").alias("first_seen"),
            F.max("snapshot_date").alias("last_seen"),
        )
    )
    chains = date_ranges.groupBy("component").agg(
        F.min(struct("first_seen", "id")).id.alias("chain_id"),
        count("*").alias("chain_size"),
        F.min("first_seen").alias("chain_first_seen"),
        F.max("last_seen").alias("chain_last_seen"),
    )
    return join_lookup(
        date_ranges.select(*ADVERT_KEY, "component"), chains, ["component"], ["id"]
    ).drop("component")


def merge_into_register(
    register: DataFrame, listings: DataFrame, latest_dates: DataFrame
) -> DataFrame:
    """Upsert listings into the register. Snapshots may arrive in any date order but must not be merged twice.

    `latest_dates` holds each series' latest merged `snapshot_date`; an advert is active if last seen on that date.
    """
    initial_values = {
        "first_seen": col("snapshot_date"),
        "last_seen": col("snapshot_date"),
        "n_snapshots": lit(1),
    }
    existing = register.drop("active")
    merged = (
        existing.unionByName(
            listings.withColumns(initial_values).select(*existing.columns)
        )
        .groupBy(*ADVERT_KEY)
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("n_snapshots").alias("n_snapshots"),
            max_by(struct("price", "title", "link"), "last_seen").alias("last"),
        )
    )
    is_active = (col("last_seen") == col("snapshot_date")).alias("active")
    with_latest_date = join_lookup(merged, latest_dates, SERIES_KEY, ["id"])
    return with_latest_date.select(
        *ADVERT_KEY, "first_seen", "last_seen", "n_snapshots", is_active, "last.*"
    )


def extend_price_history(history: DataFrame, listings: DataFrame) -> DataFrame:
    """Extend the SCD Type 2 price history with new snapshots, which must be later than everything in `history`.

    Each `history` row must include `resumed_on`, the first new snapshot date of its series. Open intervals are
    closed on that date, each listing becomes a single-snapshot interval, and adjacent intervals with the same
    price are merged.
    """
    closed_intervals = history.withColumn(
        "valid_to", coalesce("valid_to", "resumed_on")
    ).drop("resumed_on", "version")
    new_intervals = listings.withColumns(
        {
            "price": when(col("price") != "", col("price")),
            "valid_from": col("snapshot_date"),
            "valid_to": col("next_date"),
            "n_snapshots": lit(1),
        }
    )
    advert_window = Window.partitionBy(*ADVERT_KEY).orderBy("valid_from")
    continues_previous = lag("valid_to").over(advert_window).eqNullSafe(
        col("valid_from")
    ) & (lag("price").over(advert_window).eqNullSafe(col("price")))
    return (
        closed_intervals.unionByName(new_intervals.select(*closed_intervals.columns))
        .withColumn("starts", ~continues_previous)
        .withColumn("version", count_if("starts").over(advert_window).cast("int"))
        .groupBy(*ADVERT_KEY, "version", "price")
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by("valid_to", "valid_from").alias("valid_to"),
            F.sum("n_snapshots").alias("n_snapshots"),
        )
    )
