"""Mergeable weekly sketches, so that longer periods can be aggregated without rescanning the listings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    map_from_arrays,
    trunc,
    when,
)

from flatledger.functions.text import null_if_blank
from flatledger.functions.values import MONEY, to_hundredths
from flatledger.operators.snapshots import filter_valid_ids

# These sizes give a rank error of about 0.3% for quantiles and a standard error of 0.8% for distinct counts.
QUANTILE_SKETCH_SIZE = 1000
DISTINCT_SKETCH_BITS = 14


def weekly_price_sketches(adverts: DataFrame) -> DataFrame:
    """Build a KLL sketch of prices per province and date, in integer grosze so that quantiles are actual prices."""
    sketch = kll_sketch_agg_bigint(to_hundredths("price"), QUANTILE_SKETCH_SIZE)
    priced = adverts.dropna(subset="price")
    return priced.groupBy("province", "snapshot_date").agg(
        count("*").alias("n_prices"), sketch.alias("sketch")
    )


def monthly_quantiles(sketches: DataFrame, percentiles: list[int]) -> DataFrame:
    """Merge the weekly price sketches and return one row per province, month and percentile."""
    monthly = sketches.groupBy(
        "province", trunc("snapshot_date", "month").alias("month")
    ).agg(
        F.sum("n_prices").alias("n_prices"),
        kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    quantiles = kll_sketch_get_quantile_bigint(
        "sketch", lit([percentile / 100 for percentile in percentiles])
    )
    exploded = monthly.select(
        "*",
        explode(map_from_arrays(lit(percentiles), quantiles)).alias(
            "percent", "grosze"
        ),
    )
    price = (col("grosze").cast("decimal(14,0)") / 100).cast(MONEY)
    return exploded.select(
        "province", "month", "percent", "n_prices", price.alias("price")
    )


def weekly_id_sketches(stored_rows: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of ids per province and date."""
    grouped = filter_valid_ids(stored_rows).groupBy(
        null_if_blank("province").alias("province"), "snapshot_date"
    )
    return grouped.agg(
        count("*").alias("n_rows"),
        hll_sketch_agg("id", DISTINCT_SKETCH_BITS).alias("sketch"),
    )


def estimate_distinct_adverts(sketches: DataFrame) -> DataFrame:
    """Estimate the number of distinct ids per province and month, per province, and overall."""
    level = (
        when(grouping("province") == 1, "all")
        .when(grouping("month") == 1, "province")
        .otherwise("month")
    )
    merged = (
        sketches.withColumn("month", trunc("snapshot_date", "month"))
        .rollup("province", "month")
        .agg(
            level.alias("level"),
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("n_adverts"),
        )
    )
    return merged.select("level", "province", "month", "n_rows", "n_adverts")
