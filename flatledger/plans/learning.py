"""Jobs that train models on market data. Each job is deterministic and saves its model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit

from flatledger.models import ending, price, rooms, segments
from flatledger.operators.market import (
    latest_adverts,
    market_dates,
    build_market_with_search_counts,
    advert_observations,
)
from flatledger.scratch import materialize, resolve_output_dir
from flatledger.sources.files import write_table
from flatledger.sources.inputs import read_store


def price_model(
    spark: SparkSession, source: str, output: str | None = None, test_dates: int = 4
) -> DataFrame:
    """Train an asking price model on size, location and features, and score every advert with a non-null `rate`.

    Adverts that first appear on the latest `test_dates` dates are held out. Writes the model and its test
    error to `price_model`.
    """
    path = f"{resolve_output_dir(spark, output)}/price_model"
    adverts = materialize(
        _train_test_split(spark, source, test_dates)
        .dropna(subset="rate")
        .drop("title", "link")
    )
    price.train(_training_rows(adverts.filter("not is_test")), path)
    scored = price.score(adverts, path)
    write_table(price.evaluate(scored), f"{path}/metrics")
    return scored.select("id", "is_test", "price", "predicted_price")


def rooms_imputation(
    spark: SparkSession, source: str, output: str | None = None, test_dates: int = 4
) -> DataFrame:
    """Train a model to predict the number of rooms from area and title, and impute missing values.

    Adverts that first appear on the latest `test_dates` dates are held out. Writes the model and its test
    accuracy to `rooms_model`.
    """
    path = f"{resolve_output_dir(spark, output)}/rooms_model"
    adverts = materialize(
        _train_test_split(spark, source, test_dates).select(
            "id", "is_test", "rooms", "area", "title"
        )
    )
    rooms.train(
        _training_rows(adverts.filter("not is_test and rooms is not null")), path
    )
    scored = rooms.score(adverts, path)
    write_table(rooms.evaluate(scored), f"{path}/metrics")
    imputed_rooms = coalesce("rooms", "predicted_rooms").alias("filled_rooms")
    return scored.select("id", "is_test", "rooms", "predicted_rooms", imputed_rooms)


def ending_risk_model(
    spark: SparkSession, source: str, output: str | None = None, test_dates: int = 5
) -> DataFrame:
    """Train a model to predict which adverts end by the next week, and score the latest `test_dates` dates.

    Trains only on earlier dates. Writes the model and its test metrics to `ending_model`.
    """
    path = f"{resolve_output_dir(spark, output)}/ending_model"
    store = read_store(spark, source)
    dates = market_dates(*store)
    examples = ending.build_labelled_examples(
        build_market_with_search_counts(*store), dates
    )
    is_test = col("snapshot_date").isin(dates[-test_dates:])
    ending.train(_training_rows(examples.filter(~is_test)), path)
    scored = ending.score(examples.filter(is_test), path).select(
        "snapshot_date", "id", "ended", "risk"
    )
    write_table(ending.evaluate(scored), f"{path}/metrics")
    return scored


def market_segments(
    spark: SparkSession, source: str, output: str | None = None, n_segments: int = 5
) -> DataFrame:
    """Cluster adverts into segments by area and price per square metre, numbered in ascending order of area.

    Writes each segment's feature means and advert count, with the scaler parameters, to `segments`.
    """
    adverts = materialize(
        latest_adverts(*read_store(spark, source)).select("id", "area", "rate").dropna()
    )
    scaler_params = segments.fit_scaler(adverts)
    points = segments.standardize(adverts, scaler_params)
    assignments = points.withColumn(
        "segment", segments.nearest_centroid(segments.fit_centroids(points, n_segments))
    )
    summary = assignments.groupBy("segment").agg(
        count("*").alias("n_adverts"),
        *(
            avg(feature).alias(f"mean_{feature}")
            for feature in segments.FEATURE_COLUMNS
        ),
        *(lit(value).alias(name) for name, value in scaler_params.items()),
    )
    write_table(summary, f"{resolve_output_dir(spark, output)}/segments")
    return assignments


def _train_test_split(spark: SparkSession, source: str, test_dates: int) -> DataFrame:
    """Return each advert's latest record, with `is_test` set if it first appeared on the latest `test_dates` dates."""
    store = read_store(spark, source)
    is_test = F.min("snapshot_date").isin(market_dates(*store)[-test_dates:])
    return latest_adverts(*store).join(
        advert_observations(*store).groupBy("id").agg(is_test.alias("is_test")), "id"
    )


def _training_rows(rows: DataFrame) -> DataFrame:
    if rows.isEmpty():
        raise ValueError(
            "nothing is left to learn from once the test dates are held out"
        )
    return rows
