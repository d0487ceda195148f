"""Tests for the snapshot diff rules."""

from collections import Counter
from random import Random

from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from flatledger.operators.diff import HOT_KEY_THRESHOLD, align, classify_changes, diff
from flatledger.plans.changes import aligned_snapshots
from flatledger.schema import ADDED, CHANGE_COLUMNS, COMPARISON_KEY, ENDED, REPRICED
from tests.support.by_hand import diff_snapshots
from tests.support.tables import assert_same_rows, query

LISTING_SCHEMA = "id string, price string, link string"
NO_ROW = "no row"

# Each case is (old price, new price, expected (change, price, link) or None if unchanged).
DIFF_CASES = [
    (NO_ROW, "100 zł", (ADDED, "100 zł", "new")),
    ("100 zł", NO_ROW, (ENDED, "100 zł", "old")),
    ("100 zł", "90 zł", (REPRICED, "90 zł", "new")),
    ("100 zł", "100 zł", None),
    ("100 zł", "100,00 zł", (REPRICED, "100,00 zł", "new")),
    ("100 zł", "", (ENDED, "100 zł", "old")),
    (None, "100 zł", (ADDED, "100 zł", "new")),
    (None, None, (REPRICED, None, "new")),
    (None, NO_ROW, (REPRICED, None, None)),
    (NO_ROW, "", (REPRICED, None, "new")),
]


def test_count_based_and_join_based_diffs_apply_each_rule(spark):
    old_df = spark.createDataFrame(
        [
            (str(n), case[0], "old")
            for n, case in enumerate(DIFF_CASES)
            if case[0] != NO_ROW
        ],
        LISTING_SCHEMA,
    )
    new_df = spark.createDataFrame(
        [
            (str(n), case[1], "new")
            for n, case in enumerate(DIFF_CASES)
            if case[1] != NO_ROW
        ],
        LISTING_SCHEMA,
    )
    expected = [
        dict(zip(CHANGE_COLUMNS, (str(n), *case[2])))
        for n, case in enumerate(DIFF_CASES)
        if case[2]
    ]
    assert_same_rows(diff(new_df, old_df), expected)
    assert_same_rows(
        classify_changes(align(new_df, old_df, ["id"]))
        .dropna(subset="change")
        .select(*CHANGE_COLUMNS),
        expected,
    )


def test_hot_keys_and_blank_ids_match_reference_diff(spark):
    rng = Random(3)

    def make_snapshot_rows(row_counts):
        prices = ["1 zł"] * 6 + ["2 zł", "", None]
        return [
            {
                "id": advert_id,
                "price": rng.choice(prices),
                "link": rng.choice(["a", "b", None]),
            }
            for advert_id, n_rows in row_counts.items()
            for _ in range(n_rows)
        ]

    new_rows = make_snapshot_rows(
        {
            "crowd": HOT_KEY_THRESHOLD,
            " at": HOT_KEY_THRESHOLD - 1,
            "below": HOT_KEY_THRESHOLD - 2,
            "only new": 2 * HOT_KEY_THRESHOLD,
            None: 4 * HOT_KEY_THRESHOLD,
        }
    )
    old_rows = make_snapshot_rows(
        {
            "crowd": HOT_KEY_THRESHOLD,
            "at\t": 1,
            "below": 1,
            "only old": 2 * HOT_KEY_THRESHOLD,
            " ": 4 * HOT_KEY_THRESHOLD,
        }
    )
    changes_df = diff(
        spark.createDataFrame(new_rows, LISTING_SCHEMA),
        spark.createDataFrame(old_rows, LISTING_SCHEMA),
    )
    assert_same_rows(changes_df, diff_snapshots(new_rows, old_rows))


def test_heavily_skewed_id_does_not_cause_join_explosion(spark):
    old_df = spark.range(500_000).select(
        lit("1").alias("id"), lit("5 zł").alias("price"), F.hex("id").alias("link")
    )
    new_df = old_df.union(spark.createDataFrame([("1", "4 zł", "cut")], LISTING_SCHEMA))
    counts_df = diff(new_df, old_df).groupBy(*CHANGE_COLUMNS).count()
    assert [tuple(row) for row in counts_df.collect()] == [
        ("1", REPRICED, "4 zł", "cut", 500_000)
    ]


def test_swapping_inputs_swaps_added_and_ended(spark):
    first_df = spark.createDataFrame(
        [(str(n), f"{n % 3} zł", "x") for n in range(0, 30)], LISTING_SCHEMA
    )
    second_df = spark.createDataFrame(
        [(str(n), f"{n % 2} zł", "x") for n in range(10, 35)], LISTING_SCHEMA
    )

    def count_changes(new_df, old_df):
        return Counter(row.change for row in diff(new_df, old_df).collect())

    assert count_changes(first_df, first_df) == {}
    assert count_changes(second_df, first_df) == {ADDED: 5, ENDED: 10, REPRICED: 14}
    assert count_changes(first_df, second_df) == {ADDED: 10, ENDED: 5, REPRICED: 14}
    assert count_changes(first_df.limit(0), first_df) == {ENDED: 30}


def test_null_key_is_compared_below_and_at_hot_key_threshold(spark):
    rows = [
        (None, str(n), "1 zł", "l")
        for n in (HOT_KEY_THRESHOLD - 1, HOT_KEY_THRESHOLD)
        for _ in range(n)
    ]
    new_df = spark.createDataFrame(rows, f"city string, {LISTING_SCHEMA}")
    counts = Counter(
        (row.city, row.id) for row in diff(new_df, new_df.limit(0), ["city"]).collect()
    )
    assert counts == {
        (None, str(n)): n for n in (HOT_KEY_THRESHOLD - 1, HOT_KEY_THRESHOLD)
    }


def test_aligned_snapshots_contain_every_change(spark, awkward, split_everything):
    classified_df = classify_changes(aligned_snapshots(spark, awkward)).dropna(
        subset="change"
    )
    assert_same_rows(
        classified_df.select(*COMPARISON_KEY, *CHANGE_COLUMNS),
        query(awkward, "snapshot_diff"),
    )
