"""Extended snapshot comparisons: reconciling feeds, skipping failed scrapes, and field-level and price changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    explode,
    expr,
    lag,
    lit,
    min_by,
    struct,
    when,
)

from flatledger.functions.text import null_if_blank, null_if_empty
from flatledger.functions.values import MONEY, money, safe_divide
from flatledger.operators.diff import (
    align,
    align_sides,
    classify_changes,
    read_comparison_sides,
)
from flatledger.operators.skew import add_group_row_number
from flatledger.operators.snapshots import (
    advert_history_window,
    build_calendar,
    read_snapshot_listings,
    single_feed_first_order,
)
from flatledger.schema import (
    COMPARISON_KEY,
    LISTING_COLUMNS,
    MULTI,
    SERIES_KEY,
    SINGLE,
    SNAPSHOT_KEY,
)
from flatledger.scratch import materialize


def healthy_comparisons(health: DataFrame) -> DataFrame:
    """Pair each healthy snapshot with the previous healthy one, and count the collapsed snapshots between them."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("snapshot_date")
    with_counts = health.withColumn(
        "n_collapsed", count_if(col("status") == "collapsed").over(series_window)
    )
    paired = with_counts.filter("status = 'ok'").withColumns(
        {
            "previous_date": lag("snapshot_date").over(series_window),
            "n_skipped": (
                col("n_collapsed") - lag("n_collapsed").over(series_window)
            ).cast("int"),
        }
    )
    return paired.dropna(subset="previous_date").select(*COMPARISON_KEY, "n_skipped")


def align_listings(stored: DataFrame, comparisons: DataFrame) -> DataFrame:
    """Full outer join the two snapshots of each comparison, using the same id matching as `diff`."""
    sides = read_comparison_sides(stored, comparisons).select(
        *COMPARISON_KEY, "is_new", "line_no", *LISTING_COLUMNS
    )
    return align_sides(
        sides.withColumn("id", null_if_blank("id")), [*COMPARISON_KEY, "id"]
    )


def reconcile_feeds(stored: DataFrame, manifest: DataFrame) -> DataFrame:
    """Merge both feeds into one listing per id, then diff each search's consecutive dates that have both feeds."""
    feed = col("feed")
    has_both_feeds = bool_or(feed == SINGLE) & bool_or(feed == MULTI)
    shared_dates = (
        manifest.groupBy("search_id", "snapshot_date")
        .agg(has_both_feeds.alias("has_both"))
        .filter("has_both")
    )
    dates = build_calendar(shared_dates, ["search_id"]).drop("ordinal", "age")
    listings = read_snapshot_listings(
        stored, dates.withColumn("feed", explode(lit([SINGLE, MULTI])))
    )

    preferred_listing = min_by(
        struct("price", "link"),
        struct(null_if_empty("price").isNull(), single_feed_first_order()),
    )
    merged = listings.groupBy(*dates.columns, "id").agg(
        preferred_listing.alias("listing"),
        when(has_both_feeds, "both").otherwise(F.min(feed)).alias("feeds"),
    )
    merged = materialize(merged)
    value_columns = ["id", "listing.price", "listing.link", "feeds"]
    keys = ["search_id", "snapshot_date", "previous_date"]
    new = merged.dropna(subset="previous_date").select(*keys, *value_columns)
    old = merged.dropna(subset="next_date").select(
        "search_id", "next_date", "snapshot_date", *value_columns
    )

    changes = classify_changes(
        align(new, old.toDF(*new.columns), [*keys, "id"])
    ).dropna(subset="change")
    feed_columns = [
        col("feeds_old").alias("old_feeds"),
        col("feeds_new").alias("new_feeds"),
    ]
    return changes.select(
        "search_id",
        "snapshot_date",
        "id",
        "previous_date",
        "change",
        "price",
        "link",
        *feed_columns,
    )


def with_previous_values(listings: DataFrame, columns: list[str]) -> DataFrame:
    """Keep listings whose id was also present on `previous_date`, adding that date's values as the struct `old`."""
    previous_values = lag(struct("snapshot_date", *columns)).over(
        advert_history_window()
    )
    return listings.withColumn("old", previous_values).filter(
        col("old.snapshot_date") == col("previous_date")
    )


def field_changes(listings: DataFrame) -> DataFrame:
    """Return one row per listing and field that changed since the previous snapshot. Empty strings count as null."""
    columns = [name for name in LISTING_COLUMNS if name != "id"]
    paired = with_previous_values(
        listings.withColumns({name: null_if_empty(name) for name in columns}), columns
    )
    stack_args = ", ".join(f"'{name}', old.{name}, {name}" for name in columns)
    unpivoted_fields = expr(f"stack({len(columns)}, {stack_args})").alias(
        "field", "old_value", "new_value"
    )
    changes = paired.select(*COMPARISON_KEY, "id", unpivoted_fields).filter(
        "not old_value <=> new_value"
    )
    return changes.select(
        *SNAPSHOT_KEY, "id", "field", "previous_date", "old_value", "new_value"
    )


def price_changes(listings: DataFrame) -> DataFrame:
    """Return one row per listing whose numeric price changed since the previous snapshot."""
    text_changes = with_previous_values(listings, ["price"]).filter(
        "old.price != price"
    )
    old_price = money("old.price").alias("old_price")
    new_price = money("price").alias("new_price")
    amount_changes = text_changes.select(
        *SNAPSHOT_KEY, "id", "previous_date", old_price, new_price, "link"
    ).filter("old_price != new_price")
    with_deltas = amount_changes.withColumns(
        {
            "difference": (col("new_price") - col("old_price")).cast(MONEY),
            "ratio": safe_divide("new_price", "old_price"),
        }
    )
    ranked = add_group_row_number(
        with_deltas, SNAPSHOT_KEY, ["difference", "id"], "move_rank"
    )
    return ranked.select(
        *with_deltas.drop("link").columns, col("move_rank").cast("int"), "link"
    )
