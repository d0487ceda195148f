"""Fair asking price model: the log rate is a location baseline (`level`) plus a linear effect of the flat's features.

A location's level is its mean log rate, shrunk towards the level of its parent location. A district with few
adverts therefore stays close to its city, and an unseen district falls back to its city's level. Levels are stored
as a lookup table rather than as model weights, because the number of locations is unbounded.
"""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    exp,
    explode,
    isnull,
    lit,
    log,
    percentile_approx,
)

from flatledger.models.linear import clip, fit_weights, linear_predictor
from flatledger.operators.skew import join_lookup
from flatledger.schema import DISTRICT_KEY, MULTI
from flatledger.scratch import materialize_with_stats
from flatledger.sources.files import write_table

# Shrinkage strength: the parent location's level has the weight of this many adverts in the child location.
PRIOR_WEIGHT = 2
_LOCATION_SCHEMA = "place array<string>, n_adverts bigint, log_rate_sum decimal(28,12)"


def train(adverts_df: DataFrame, path: str) -> None:
    """Fit the model on adverts that have a rate, and save it to `path`."""
    # Use decimals so that the sums do not depend on row order.
    log_rate = log("rate").cast("decimal(18,12)")
    by_location = adverts_df.select(
        explode(array(*_places())).alias("place"), "rate"
    ).groupBy("place")
    location_stats_df = by_location.agg(
        count("*").alias("n_adverts"), F.sum(log_rate).alias("log_rate_sum")
    )
    with_level_df = _with_district_level(
        adverts_df, write_table(location_stats_df, f"{path}/places")
    )
    ridge = LinearRegression(solver="normal", regParam=0.001)
    write_table(
        fit_weights(
            ridge, with_level_df, _feature_columns(), log("rate") - col("level")
        ),
        f"{path}/weights",
    )


def score(adverts_df: DataFrame, path: str) -> DataFrame:
    """Add a `predicted_price` column to adverts that have an area, using the model saved at `path`."""
    spark = adverts_df.sparkSession
    with_level_df = _with_district_level(
        adverts_df, spark.read.schema(_LOCATION_SCHEMA).parquet(f"{path}/places")
    )
    log_rate = col("level") + linear_predictor(
        spark, f"{path}/weights", _feature_columns()
    )
    return with_level_df.withColumn(
        "predicted_price", col("area") * exp(log_rate)
    ).drop("place", "level")


def evaluate(scored_df: DataFrame) -> DataFrame:
    """Compute the median relative test error of the model and of a baseline (area times the median training rate)."""
    median_rate = (
        scored_df.filter("not is_test").agg(percentile_approx("rate", 0.5)).first()[0]
    )

    def median_error(prediction: Column) -> Column:
        return percentile_approx(F.abs(prediction / col("price") - 1), 0.5)

    return scored_df.filter("is_test").agg(
        count("*").alias("n_test_rows"),
        median_error(col("predicted_price")).alias("model_error"),
        median_error(col("area") * median_rate).alias("baseline_error"),
    )


def _feature_columns() -> dict[str, Column]:
    return {
        "log_area": clip(log("area"), 2, 6),
        "rooms": clip(col("rooms"), 0, 8),
        "rooms_unknown": isnull("rooms"),
        "floor": clip(col("floor"), -1, 20),
        "ground_floor": col("floor") <= 0,
        "elevator": col("elevator"),
        "elevator_unknown": isnull("elevator"),
        "in_investment": col("feed") == MULTI,
    }


def _places() -> list[Column]:
    """Return an advert's location hierarchy, from the whole market down to its district."""
    return [
        F.slice(array(*DISTRICT_KEY), 1, depth)
        for depth in range(len(DISTRICT_KEY) + 1)
    ]


def _with_district_level(
    adverts_df: DataFrame, location_stats_df: DataFrame
) -> DataFrame:
    """Add the `level` of each advert's district. It is computed per district, so adverts are joined only once."""
    lookup = materialize_with_stats(location_stats_df)
    n = col("n_adverts")
    total = col("log_rate_sum").cast("double")
    parent_level = col("level")
    level = coalesce(
        (total + PRIOR_WEIGHT * parent_level) / (n + PRIOR_WEIGHT),
        total / n,
        parent_level,
    ).alias("level")
    districts_df = (
        adverts_df.select(*DISTRICT_KEY)
        .distinct()
        .withColumn("level", lit(None).cast("double"))
    )
    for location in _places():
        joined_df = join_lookup(
            districts_df.withColumn("place", location),
            lookup,
            ["place"],
            DISTRICT_KEY,
            "left",
        )
        districts_df = joined_df.select(*DISTRICT_KEY, "place", level)
    return join_lookup(
        adverts_df.withColumn("place", _places()[-1]),
        districts_df.drop(*DISTRICT_KEY),
        ["place"],
        ["id"],
    )
