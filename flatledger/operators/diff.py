"""Detect changes between an old and a new snapshot.

Rows are matched on stripped id. Duplicate ids match many-to-many, and a blank id never matches. Only the two
price strings determine the change type. A price is missing if it is null or empty, or if its row is absent:

    new price   old price   change     reported row
    present     missing     added      new
    missing     present     ended      old
    present     different   repriced   new
    missing     missing     repriced   new, if there is one

`diff` never builds the joined pairs, since an id with n duplicates would produce n² of them. Instead it counts
each row's matches by category and repeats the row's change that many times.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from flatledger.functions.text import null_if_blank, null_if_empty
from flatledger.operators.skew import (
    SALTED_JOIN_SLICE_ROWS,
    find_hot_keys,
    join_lookup,
    add_group_row_number,
    salted_join,
    repeat_rows,
    top_k_per_key,
)
from flatledger.operators.snapshots import read_snapshot_rows, single_feed_first_order
from flatledger.schema import ADDED, CHANGE_COLUMNS, COMPARISON_KEY, ENDED, REPRICED
from flatledger.scratch import Measured, materialize_with_stats

# An id with at least this many rows in one comparison is a hot key: its matches are counted by aggregation
# instead of by a window in a single task.
HOT_KEY_THRESHOLD = 100


def diff(new: DataFrame, old: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Return the changes (`keys`, id, change, price, link) between two tables, compared separately per key."""
    columns = [*(keys or []), "id", "price", "link"]
    sides = new.select(*columns, lit(True).alias("is_new")).union(
        old.select(*columns, lit(False))
    )
    return diff_sides(sides, keys or [])


def diff_stored(stored: DataFrame, comparisons: DataFrame) -> DataFrame:
    """Diff each comparison's stored snapshot against the same series' snapshot on `previous_date`.

    Extra columns in `comparisons` are passed through.
    """
    keys = [
        *COMPARISON_KEY,
        *(name for name in comparisons.columns if name not in COMPARISON_KEY),
    ]
    return diff_sides(read_comparison_sides(stored, comparisons), keys)


def read_comparison_sides(stored: DataFrame, comparisons: DataFrame) -> DataFrame:
    """Read both snapshots of each comparison in one scan of the store, flagging each row with `is_new`."""
    sides = comparisons.select("*", explode(lit([True, False])).alias("is_new"))
    side_date = when(col("is_new"), col("snapshot_date")).otherwise(
        col("previous_date")
    )
    snapshot_keys = sides.withColumns(
        {"compared_on": col("snapshot_date"), "snapshot_date": side_date}
    )
    return (
        read_snapshot_rows(stored, snapshot_keys)
        .drop("snapshot_date")
        .withColumnRenamed("compared_on", "snapshot_date")
    )


def diff_sides(sides: DataFrame, keys: list[str]) -> DataFrame:
    """Like `diff`, but for one table that holds both sides, flagged by `is_new`."""
    normalized = _normalize(sides, keys)
    match_keys = ["pairing_key", *keys]
    with_counts = _count_with_window(
        top_k_per_key(normalized, match_keys, ["price"], HOT_KEY_THRESHOLD, "nth"),
        match_keys,
    )
    # A hot key emits only a marker row with a null change, which flags it for reprocessing below.
    is_below_threshold = col("n_new") + col("n_old") < HOT_KEY_THRESHOLD
    outcomes = when(is_below_threshold, _change_outcomes()).when(
        col("nth") == HOT_KEY_THRESHOLD, array(_outcome_struct(None, lit(1)))
    )
    metrics = {"most_copies": F.max("copies"), "n_crowded": count_if(isnull("change"))}
    first_pass = materialize_with_stats(
        _explode_outcomes(with_counts, match_keys, outcomes), **metrics
    )
    changes = first_pass.rows.dropna(subset="change")
    max_copies = first_pass.metrics["most_copies"] or 0

    if first_pass.metrics["n_crowded"]:
        hot_keys = first_pass.rows.filter(isnull("change")).select(*match_keys)
        hot_changes = materialize_with_stats(
            _explode_outcomes(
                _count_hot_keys(normalized, hot_keys), match_keys, _change_outcomes()
            ),
            **metrics
        )
        changes = changes.unionByName(hot_changes.rows)
        max_copies = max(max_copies, hot_changes.metrics["most_copies"] or 0)
    return repeat_rows(changes, "copies", "copy", max_copies).select(
        *keys, *CHANGE_COLUMNS
    )


def _normalize(sides: DataFrame, keys: list[str]) -> DataFrame:
    """Normalize ids and prices. A blank id gets a `pairing_key` that cannot match a stripped id or the other side."""
    cleaned = sides.withColumns(
        {"id": null_if_blank(col("id").cast("string")), "price": null_if_empty("price")}
    )
    blank_id_key = concat_ws(" ", lit(""), "is_new", xxhash64("link"))
    return cleaned.select(
        *keys,
        coalesce("id", blank_id_key).alias("pairing_key"),
        "is_new",
        "id",
        "price",
        "link"
    )


def _count_conditions() -> dict[str, Column]:
    """Return the condition for each per-id row count, keyed by output column name."""
    is_new = col("is_new")
    is_price_missing = isnull("price")
    return {
        "n_new": is_new,
        "n_old": ~is_new,
        "n_new_unpriced": is_new & is_price_missing,
        "n_old_unpriced": ~is_new & is_price_missing,
    }


def _count_with_window(df: DataFrame, match_keys: list[str]) -> DataFrame:
    price_window = Window.partitionBy(*match_keys).orderBy("price")
    full_frame = price_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    same_price_frame = price_window.rangeBetween(Window.currentRow, Window.currentRow)
    counts = {
        name: count_if(condition).over(full_frame)
        for name, condition in _count_conditions().items()
    }
    n_old_same_price = count_if(~col("is_new")).over(same_price_frame)
    return df.withColumns({**counts, "n_old_alike": n_old_same_price, "weight": lit(1)})


def _count_hot_keys(df: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Compute the `_count_with_window` counts for hot keys, first collapsing duplicate rows into one with a `weight`."""
    # Wrap the key in a struct to make the join null-safe.
    key_struct = struct(*hot_keys.columns).alias("_advert")
    join_keys = ["_advert"]
    salt_columns = ["is_new", "price", "link"]
    weighted = df.groupBy(*df.columns).agg(count("*").alias("weight"), key_struct)
    weighted = materialize_with_stats(
        join_lookup(
            weighted, hot_keys.select(key_struct), join_keys, salt_columns, "left_semi"
        )
    ).rows
    weighted = weighted.withColumn("price_key", coalesce("price", lit("")))

    def weighted_count(condition: Column) -> Column:
        return F.sum(when(condition, col("weight")).otherwise(0))

    id_counts = weighted.groupBy(*join_keys).agg(
        *(
            weighted_count(condition).alias(name)
            for name, condition in _count_conditions().items()
        )
    )
    price_counts = weighted.groupBy(*join_keys, "price_key").agg(
        weighted_count(~col("is_new")).alias("n_old_alike")
    )
    return join_lookup(
        join_lookup(weighted, id_counts, join_keys, salt_columns),
        price_counts,
        [*join_keys, "price_key"],
        salt_columns,
    )


def _change_outcomes() -> Column:
    """Return an array of the changes to report for a row, each with the number of pairs that produce it."""
    is_new = col("is_new")
    has_price = isnotnull("price")
    n_new = col("n_new")
    n_old = col("n_old")
    n_old_unpriced = col("n_old_unpriced")
    n_old_missing = when(n_old == 0, 1).otherwise(n_old_unpriced)
    n_new_missing = when(n_new == 0, 1).otherwise(col("n_new_unpriced"))
    n_old_different = n_old - n_old_unpriced - col("n_old_alike")
    return (
        when(
            is_new & has_price,
            array(
                _outcome_struct(ADDED, n_old_missing),
                _outcome_struct(REPRICED, n_old_different),
            ),
        )
        .when(is_new, array(_outcome_struct(REPRICED, n_old_missing)))
        .when(has_price, array(_outcome_struct(ENDED, n_new_missing)))
        .when(n_new == 0, array(_outcome_struct(REPRICED, lit(1))))
    )


def _outcome_struct(change: str | None, n_pairs: Column) -> Column:
    copies = (n_pairs * col("weight")).cast("bigint")
    return struct(lit(change).cast("string").alias("change"), copies.alias("copies"))


def _explode_outcomes(
    with_counts: DataFrame, match_keys: list[str], outcomes: Column
) -> DataFrame:
    # For an old row without a price, the reported row is the absent new one, so the link is null.
    link = when(col("is_new") | isnotnull("price"), col("link")).alias("link")
    return with_counts.select(
        *match_keys, "id", "price", link, inline(outcomes)
    ).filter("copies > 0")


def align(new: DataFrame, old: DataFrame, keys: list[str]) -> DataFrame:
    """Full outer join both tables on `keys`, suffixing the other columns with `_new` and `_old`.

    Intended for tables with few rows per key; use `align_sides` for skewed data.
    """
    return _add_column_suffix(new, "_new", keys).join(
        _add_column_suffix(old, "_old", keys), keys, "full_outer"
    )


def align_sides(sides: DataFrame, keys: list[str]) -> DataFrame:
    """Like `align`, but for one table with `is_new` and `line_no`. Hot keys are salted to spread them across tasks."""

    def split_sides(df: DataFrame) -> list[DataFrame]:
        return [
            df.filter(condition).drop("is_new")
            for condition in ("is_new", "not is_new")
        ]

    materialized = materialize_with_stats(sides)
    hot_keys = find_hot_keys(materialized, keys, SALTED_JOIN_SLICE_ROWS)
    if hot_keys is None:
        return align(*split_sides(materialized.rows), keys)
    regular_rows, hot_rows = hot_keys.split(materialized.rows)
    new, old = (
        _add_column_suffix(side, suffix, keys)
        for side, suffix in zip(split_sides(hot_rows), ("_new", "_old"))
    )
    aligned = align(*split_sides(regular_rows), keys).unionByName(
        salted_join(materialized.narrowed(new), old, keys, ["line_no_new"])
    )
    for side, other_side, line_no in [
        (new, old, "line_no_new"),
        (old, new, "line_no_old"),
    ]:
        unmatched = join_lookup(
            side, other_side.select(*keys).distinct(), keys, [line_no], "left_anti"
        )
        aligned = aligned.unionByName(unmatched, allowMissingColumns=True)
    return aligned


def _add_column_suffix(df: DataFrame, suffix: str, keys: list[str]) -> DataFrame:
    return df.withColumnsRenamed(
        {name: name + suffix for name in df.columns if name not in keys}
    )


def classify_changes(aligned: DataFrame) -> DataFrame:
    """Add `change` (null if unchanged) and the `price` and `link` of the reported side."""
    new_price = null_if_empty("price_new")
    old_price = null_if_empty("price_old")
    change = (
        when(new_price.isNotNull() & old_price.isNull(), ADDED)
        .when(new_price.isNull() & old_price.isNotNull(), ENDED)
        .when(new_price.isNull() | (new_price != old_price), REPRICED)
    )
    has_ended = col("change") == ENDED
    return aligned.withColumn("change", change).withColumns(
        {
            "price": when(has_ended, old_price).otherwise(new_price),
            "link": when(has_ended, col("link_old")).otherwise(col("link_new")),
        }
    )


def order_changes(changes: DataFrame | Measured, report_keys: list[str]) -> DataFrame:
    """Add `pos`, each change's row number in its report: single feed before multi, then ascending string order."""
    sort_order = [
        single_feed_first_order(),
        *(asc_nulls_last(name) for name in CHANGE_COLUMNS),
    ]
    return add_group_row_number(changes, report_keys, sort_order, "pos")
