"""Check that the skew-handling operators match their native Spark equivalents and spread hot keys across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_first,
    lit,
    median,
    row_number,
    spark_partition_id,
    when,
)

from flatledger.operators import skew
from flatledger.operators.skew import (
    aggregate_with_medians,
    bitmap_prefilter,
    first_per_key,
    join_lookup,
    join_sparse,
    add_group_row_number,
    salted_join,
    repeat_rows,
)
from flatledger.scratch import materialize_with_stats
from flatledger.session import BROADCAST_BYTES_CONF, ROWS_PER_TASK_CONF
from tests.support.tables import collect_as_dicts, assert_same_rows

N_HOT_KEY_ROWS = 3000


@pytest.fixture(autouse=True)
def as_on_a_cluster(spark):
    """Simulate a cluster-scale run by using many small tasks and disabling broadcast joins."""
    overrides = {
        ROWS_PER_TASK_CONF: "100",
        BROADCAST_BYTES_CONF: "0",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key, value in original_conf.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame: a third of the rows share one key, a third have a null key, and `value` has many ties."""
    key_expr = "case id % 3 when 0 then 0 when 1 then null else id % 200 + 1 end as key"
    return spark.range(3 * N_HOT_KEY_ROWS).selectExpr(
        "id", key_expr, "nullif(id * 7919 % 1009 % (2 + id % 2 * 500), 1) as value"
    )


def get_max_partition_rows(df):
    return df.rdd.glom().map(len).max()


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_lookup_matches_native_join_and_spreads_hot_keys(spark, rows, how):
    lookup_df = spark.createDataFrame(
        [(0, "a"), (0, "b"), (3, "c"), (None, "d")], "key int, name string"
    )
    joined_df = join_lookup(rows, lookup_df, ["key"], ["id"], how)
    assert_same_rows(joined_df, collect_as_dicts(rows.join(lookup_df, "key", how)))
    assert get_max_partition_rows(joined_df) < N_HOT_KEY_ROWS / 2


def test_salted_join_spreads_one_key_across_tasks(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    materialized = materialize_with_stats(
        spark.range(1000, numPartitions=1).withColumn("key", lit(0))
    )
    pairs_df = salted_join(
        materialized,
        materialized.rows.withColumnRenamed("id", "other"),
        ["key"],
        ["id"],
    )
    partition_sizes = [
        row["count"] for row in pairs_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 1000**2 and max(partition_sizes) < 1000**2 / 3


def test_salted_join_splits_key_skewed_only_on_right_side(spark):
    small_df, large_df = (
        spark.range(n, numPartitions=1).withColumn("key", lit(0)) for n in (10, 20_000)
    )
    pairs_df = salted_join(
        materialize_with_stats(small_df),
        large_df.withColumnRenamed("id", "other"),
        ["key"],
        ["id"],
    )
    partition_sizes = [
        row["count"] for row in pairs_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 200_000 and max(partition_sizes) < 200_000 / 3


def test_lookup_is_broadcast_only_below_size_threshold(spark):
    spark.conf.set(BROADCAST_BYTES_CONF, "1000")
    keys_df = spark.range(5)
    assert "BroadcastHashJoin" in get_executed_plan(
        join_lookup(keys_df, keys_df.withColumn("text", lit("x")), ["id"], ["id"])
    )
    assert "Broadcast" not in get_executed_plan(
        join_lookup(keys_df, keys_df.withColumn("text", lit("x" * 500)), ["id"], ["id"])
    )


def test_bitmap_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000).selectExpr("id div 2 as key", "id % 2 as section")
    matching_df = df.filter("section = 0 or key % 100 = 0")
    filtered_df = bitmap_prefilter(
        df, matching_df.withColumn("key", col("key").cast("int")), ["key"], "section", 2
    )
    assert (
        matching_df.exceptAll(filtered_df).isEmpty()
        and filtered_df.count() < matching_df.count() + 10
    )


def test_group_row_number_matches_window_function_and_spreads_hot_keys(rows):
    rows = rows.drop("id")
    order_by = [desc_nulls_first("value")]
    numbered_df = add_group_row_number(rows, ["key"], order_by, "pos")
    expected_df = rows.withColumn(
        "pos", row_number().over(Window.partitionBy("key").orderBy(*order_by))
    )
    assert_same_rows(numbered_df, collect_as_dicts(expected_df))
    assert get_max_partition_rows(numbered_df) < N_HOT_KEY_ROWS / 2


def test_aggregate_with_medians_matches_native_median(rows):
    rows = rows.withColumn("rare", when(col("key") > 0, col("id")))
    medians = {"middle": "value", "middle_id": "id", "middle_rare": "rare"}
    count_expr = count("*").alias("n")
    expected_df = rows.groupBy("key").agg(
        count_expr, *(median(column).alias(name) for name, column in medians.items())
    )
    assert_same_rows(
        aggregate_with_medians(
            materialize_with_stats(rows), ["key"], medians, count_expr
        ),
        collect_as_dicts(expected_df),
    )


def test_first_per_key_reduces_before_the_shuffle(rows):
    map_side_plan = get_executed_plan(first_per_key(rows, ["key"], ["id"])).partition(
        "Exchange"
    )[2]
    assert "WindowGroupLimit" in map_side_plan


def test_repeat_rows_numbers_copies_and_spreads_them_across_tasks(spark):
    counts_df = spark.createDataFrame(
        [("a", 1050), ("b", 1), ("c", 0), ("d", None)], "name string, n int"
    )
    repeated_df = repeat_rows(counts_df, "n", "copy", largest=1050)
    assert sorted((row.name, row.copy) for row in repeated_df.collect()) == [
        *(("a", n) for n in range(1, 1051)),
        ("b", 1),
    ]
    assert get_max_partition_rows(repeated_df) < 1050


@pytest.mark.parametrize("n_bits", [128, skew.BITMAP_BITS])
@pytest.mark.parametrize("how", ["left", "semi", "anti"])
def test_sparse_join_matches_native_join_at_any_bitmap_saturation(
    spark, monkeypatch, how, n_bits
):
    monkeypatch.setattr(skew, "BITMAP_BITS", n_bits)
    wide_df = spark.range(900).selectExpr(
        "id as word", "nullif(id % 700, 0) as key", "1 as bits", "2 as `odd.name`"
    )
    lookup_df = spark.range(0, 800, 9).selectExpr(
        "nullif(id, 0) as key", "-id as value"
    )
    actual_df = join_sparse(wide_df, lookup_df, "key", how)
    expected_df = wide_df.join(lookup_df, "key", how)
    assert actual_df.columns == expected_df.columns
    assert_same_rows(actual_df, collect_as_dicts(expected_df))


def test_sparse_join_does_not_shuffle_unmatched_rows(spark):
    wide_df = spark.range(0, 4000, numPartitions=4).withColumn(
        "origin", spark_partition_id()
    )
    joined_df = join_sparse(
        wide_df, spark.range(0, 4000, 40).withColumn("value", lit(1)), "id", "left"
    )
    unmatched_rows = [
        row
        for row in joined_df.withColumn("task", spark_partition_id()).collect()
        if row.value is None
    ]
    assert (
        len(unmatched_rows) == 3900
        and len({(row.origin, row.task) for row in unmatched_rows}) == 4
    )
