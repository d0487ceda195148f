"""Linear models over named features: fitted by MLlib, stored as a readable table, applied as a column expression."""

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, lit, when

_INTERCEPT = "intercept"


def fit_weights(
    estimator: Estimator,
    train_df: DataFrame,
    features: dict[str, Column],
    label: Column,
) -> DataFrame:
    """Fit `estimator` and return one row with the intercept and each feature's weight. Null features are imputed as 0.

    Weights are rounded to remove floating-point noise caused by nondeterministic task completion order.
    """
    vector = array_to_vector(array(*map(_to_double_or_zero, features.values())))
    model = estimator.fit(
        train_df.select(vector.alias("features"), label.cast("double").alias("label"))
    )
    weights = {
        _INTERCEPT: model.intercept,
        **dict(zip(features, model.coefficients.toArray())),
    }
    single_row_df = train_df.sparkSession.range(1, numPartitions=1)
    return single_row_df.select(
        *(lit(round(float(weight), 6)).alias(name) for name, weight in weights.items())
    )


def linear_predictor(
    spark: SparkSession, path: str, features: dict[str, Column]
) -> Column:
    """Build the linear predictor expression from the weights saved at `path`."""
    schema = ", ".join(f"{name} double" for name in [_INTERCEPT, *features])
    weights = spark.read.schema(schema).parquet(path).first()
    return sum(
        (_to_double_or_zero(value) * weights[name] for name, value in features.items()),
        lit(weights[_INTERCEPT]),
    )


def clip(value: Column, low: float, high: float) -> Column:
    """Clip `value` to [low, high] so that a single outlier cannot dominate a score. Nulls are preserved."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def _to_double_or_zero(value: Column) -> Column:
    return coalesce(value.cast("double"), lit(0.0))
