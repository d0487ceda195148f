"""Price statistics and indices computed from the market table (see `operators.market`)."""

from dataclasses import replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    col,
    collect_list,
    count,
    exp,
    explode,
    flatten,
    inline,
    isnotnull,
    lag,
    lit,
    log,
    posexplode,
    product,
    sort_array,
    struct,
    transform,
    unix_date,
    when,
)

from flatledger.functions.values import (
    SQUARE_METRES,
    price_per_m2_sort_key,
    to_hundredths,
)
from flatledger.operators.skew import aggregate_with_medians, join_lookup, top_k_per_key
from flatledger.schema import CITY_KEY, DISTRICT_KEY
from flatledger.scratch import materialize, materialize_with_stats


def location_rollup(adverts: DataFrame) -> DataFrame:
    """Roll up advert counts and prices per date, overall and by province, city and district.

    Price statistics only include rows with a non-null `rate` (price per square metre).
    """
    price = when(isnotnull("rate"), col("price")).alias("price")
    projected = materialize_with_stats(
        adverts.select("snapshot_date", *DISTRICT_KEY, "rate", price)
    )
    level_names = ["all", *DISTRICT_KEY]
    exploded = projected.rows.select(
        "*", posexplode(lit(level_names)).alias("depth", "level")
    )
    location_columns = {
        name: when(col("depth") > index, col(name))
        for index, name in enumerate(DISTRICT_KEY)
    }
    return aggregate_with_medians(
        replace(
            projected,
            rows=exploded.withColumns(location_columns).drop("depth"),
            n_rows=projected.n_rows * len(level_names),
        ),
        ["snapshot_date", "level", *DISTRICT_KEY],
        {"median_price": "price", "median_rate": "rate"},
        count("*").alias("n_adverts"),
        count("rate").alias("n_rated"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def city_trend(adverts: DataFrame) -> DataFrame:
    """Compute each city's median rate per date, with its week-over-week ratio and four-week moving average."""
    valid_adverts = materialize_with_stats(
        adverts.select(*CITY_KEY, "snapshot_date", "rate").dropna()
    )
    medians = aggregate_with_medians(
        valid_adverts,
        [*CITY_KEY, "snapshot_date"],
        {"median_rate": "rate"},
        count("*").alias("n_adverts"),
    )
    city_window = Window.partitionBy(*CITY_KEY).orderBy(unix_date("snapshot_date"))
    return medians.withColumns(
        {
            "week_ratio": col("median_rate")
            / F.max("median_rate").over(city_window.rangeBetween(-7, -7)),
            "mean_4_weeks": avg("median_rate").over(city_window.rangeBetween(-21, 0)),
        }
    )


def matched_index(adverts: DataFrame) -> DataFrame:
    """Compute a chained index per city from the geometric mean price change of adverts listed on consecutive dates.

    Log changes are pre-aggregated by the date on which each advert was previously seen. The city's previous date
    is then determined from those aggregates, which avoids joining or sorting individual adverts by city.
    """
    valid_adverts = adverts.dropna(subset=[*CITY_KEY, "rate"]).withColumn(
        "price", to_hundredths("price")
    )
    advert_window = Window.partitionBy(*CITY_KEY, "id").orderBy("snapshot_date")
    log_change_sums = (
        valid_adverts.withColumns(
            {
                "last_seen": lag("snapshot_date").over(advert_window),
                "log_change": log(col("price") / lag("price").over(advert_window)),
            }
        )
        .groupBy(*CITY_KEY, "snapshot_date", "last_seen")
        .agg(count("*").alias("n"), F.sum("log_change").alias("log_change"))
    )
    city_window = Window.partitionBy(*CITY_KEY).orderBy(unix_date("snapshot_date"))
    previous_date = F.max("snapshot_date").over(
        city_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    is_matched = col("matched")
    period_ratios = (
        log_change_sums.withColumn("matched", col("last_seen") == previous_date)
        .groupBy(*CITY_KEY, "snapshot_date")
        .agg(
            F.sum(when(is_matched, col("n")).otherwise(0)).alias("n_matched"),
            exp(
                F.sum(when(is_matched, col("log_change") / col("n")).otherwise(0.0))
            ).alias("step"),
        )
    )
    return period_ratios.withColumn(
        "price_index", 100 * product("step").over(city_window)
    )


def repeat_sales_index(adverts: DataFrame) -> DataFrame:
    """Compute a repeat-sales index per province by regressing log price on advert and date fixed effects.

    Demeaning by advert removes the advert effects and leaves one normal equation per date. Spark aggregates the
    coefficients, so each task only has to solve a linear system with one row and column per date.
    """
    valid_adverts = adverts.dropna(subset=["province", "rate"])
    observation = struct("snapshot_date", log("price").alias("log_price"))
    price_histories = valid_adverts.groupBy("province", "id").agg(
        sort_array(collect_list(observation)).alias("seen"),
        avg(log("price")).alias("mean"),
    )
    sums_by_date_set = (
        price_histories.select(
            "province", "mean", col("seen.snapshot_date").alias("dates"), inline("seen")
        )
        .groupBy("province", "snapshot_date", "dates")
        .agg(
            count("*").alias("n"),
            F.sum(col("log_price") - col("mean")).alias("deviation"),
        )
    )
    normal_equations = (
        sums_by_date_set.withColumn("other_date", explode("dates"))
        .groupBy("province", "snapshot_date", "other_date")
        .agg(
            F.sum(col("n") / array_size("dates")).alias("weight"),
            F.sum("n").alias("n"),
            F.sum("deviation").alias("deviation"),
        )
    )

    def solve_price_index(entries: pd.DataFrame) -> pd.DataFrame:
        diagonal = entries[entries.snapshot_date == entries.other_date].sort_values(
            "snapshot_date"
        )
        weights = (
            entries.pivot(index="snapshot_date", columns="other_date", values="weight")
            .fillna(0)
            .to_numpy()
        )
        is_connected = np.arange(len(diagonal)) == 0
        for _ in range(len(diagonal)):
            is_connected = weights[is_connected].any(axis=0)
        free_indices = np.flatnonzero(is_connected)[1:]
        coefficients = np.diag(diagonal.n.to_numpy()) - weights
        date_effects = np.where(is_connected, 0.0, np.nan)
        date_effects[free_indices] = np.linalg.solve(
            coefficients[np.ix_(free_indices, free_indices)],
            diagonal.deviation.to_numpy()[free_indices],
        )
        return diagonal[["province", "snapshot_date"]].assign(
            n_adverts=diagonal.n, price_index=100 * np.exp(date_effects)
        )

    output_schema = (
        "province string, snapshot_date date, n_adverts bigint, price_index double"
    )
    return normal_equations.groupBy("province").applyInPandas(
        solve_price_index, output_schema
    )


def find_bargains(adverts: DataFrame, per_district: int) -> DataFrame:
    """Return the adverts with the lowest rates in each district, with their ratio to the district's median rate."""
    valid_adverts = materialize_with_stats(
        adverts.dropna(subset=[*DISTRICT_KEY, "rate"]).select(
            *DISTRICT_KEY, "id", "price", "area", "rate", "link"
        )
    )
    medians = aggregate_with_medians(
        valid_adverts, DISTRICT_KEY, {"district_median": "rate"}
    )
    order_by = [price_per_m2_sort_key(col("price"), col("area")), "id"]
    cheapest = top_k_per_key(
        valid_adverts.rows, DISTRICT_KEY, order_by, per_district, "bargain_rank"
    ).join(medians, DISTRICT_KEY)
    ratio = (col("rate") / col("district_median")).alias("ratio")
    return cheapest.select(
        *DISTRICT_KEY,
        "bargain_rank",
        "id",
        "price",
        "area",
        "rate",
        "district_median",
        ratio,
        "link"
    )


def find_comparables(adverts: DataFrame, k: int) -> DataFrame:
    """Find each advert's `k` nearest neighbours by area within the same district and room count, breaking ties by id.

    Adverts with the same area have the same neighbours, apart from themselves, so neighbours are computed once per
    distinct area. The candidates are the k + 1 smallest ids of that area and of each of the k areas on either side.
    """
    peer_key = [*DISTRICT_KEY, "rooms"]
    area_key = [*peer_key, "area"]
    valid_adverts = materialize(
        adverts.dropna(subset=[*peer_key, "rate"]).select(*area_key, "id", "price")
    )
    area_groups = top_k_per_key(valid_adverts, area_key, ["id"], k + 1, "nth").groupBy(
        *area_key
    )
    candidates_by_area = area_groups.agg(
        collect_list(struct("area", "id", "price")).alias("leaders")
    )

    nearby_candidates = collect_list("leaders").over(
        Window.partitionBy(*peer_key).orderBy("area").rowsBetween(-k, k)
    )
    candidates = transform(
        "around",
        lambda candidate: struct(
            F.abs(candidate.area - col("area")).cast(SQUARE_METRES).alias("area_gap"),
            candidate.id.alias("id"),
            candidate.price.alias("price"),
        ),
    )
    nearest_by_area = candidates_by_area.withColumn(
        "around", flatten(nearby_candidates)
    ).select(*area_key, F.slice(sort_array(candidates), 1, k + 1).alias("nearest"))
    neighbours = F.slice(
        F.filter("nearest", lambda candidate: candidate.id != col("id")), 1, k
    )
    ranked = join_lookup(valid_adverts, nearest_by_area, area_key, ["id"]).select(
        "id", "price", posexplode(neighbours).alias("pos", "other")
    )
    return ranked.select(
        "id",
        (col("pos") + 1).alias("neighbour_rank"),
        col("other.id").alias("comparable_id"),
        "other.area_gap",
        "price",
        col("other.price").alias("comparable_price"),
    )
