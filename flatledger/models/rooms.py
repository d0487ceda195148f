"""Predict the number of rooms from an advert's area and title.

The model is a lookup table that maps each context to the most frequent room count in the training data.
Scoring uses the most specific context with enough support, backing off to more general ones. Training only
counts rows, so it is deterministic.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    floor,
    lit,
    log,
    lower,
    regexp_extract,
    when,
)

from flatledger.operators.skew import first_per_key, join_lookup
from flatledger.scratch import materialize_with_stats
from flatledger.sources.files import write_table

MIN_ADVERTS = 2
_FALLBACK_CONTEXT = "any"
_RULE_SCHEMA = "context string, usual_rooms int, n_adverts bigint"


def train(adverts: DataFrame, path: str) -> None:
    """Train on adverts with a known room count and write the model to `path`."""
    samples = adverts.select(
        explode(array(*_backoff_contexts())).alias("context"),
        col("rooms").alias("usual_rooms"),
    )
    counts = (
        samples.dropna()
        .groupBy("context", "usual_rooms")
        .agg(count("*").alias("n_adverts"))
    )
    rules = first_per_key(counts, ["context"], [desc("n_adverts"), "usual_rooms"])
    write_table(
        rules.filter(
            (col("n_adverts") >= MIN_ADVERTS) | (col("context") == _FALLBACK_CONTEXT)
        ),
        f"{path}/rules",
    )


def score(adverts: DataFrame, path: str) -> DataFrame:
    """Add `predicted_rooms` from the model at `path`, and its fallback prediction `commonest_rooms`."""
    rules = materialize_with_stats(
        adverts.sparkSession.read.schema(_RULE_SCHEMA)
        .parquet(f"{path}/rules")
        .drop("n_adverts")
    )
    adverts = adverts.withColumn("predicted_rooms", lit(None).cast("int"))
    for context in _backoff_contexts():
        with_context = adverts.drop("usual_rooms").withColumn("context", context)
        joined = join_lookup(with_context, rules, ["context"], ["id"], "left")
        adverts = joined.withColumn(
            "predicted_rooms", coalesce("predicted_rooms", "usual_rooms")
        ).drop("context")
    return adverts.withColumnRenamed("usual_rooms", "commonest_rooms")


def evaluate(scored: DataFrame) -> DataFrame:
    """Compute the test-set accuracy of the model and of the majority-class baseline."""
    return scored.filter("is_test and rooms is not null").agg(
        count("*").alias("n_test_rows"),
        avg((col("predicted_rooms") == col("rooms")).cast("int")).alias(
            "model_accuracy"
        ),
        avg((col("commonest_rooms") == col("rooms")).cast("int")).alias(
            "baseline_accuracy"
        ),
    )


def _backoff_contexts() -> list[Column]:
    """Return the context columns from most to least specific. A context is null if one of its inputs is missing."""
    title_rooms = regexp_extract(
        lower("title"), r"(?<![0-9])[0-9]{1,2}(?=[ -]?pok)|kawalerka", 0
    )
    title_context = concat(lit("title="), when(title_rooms != "", title_rooms))
    fine_bin, coarse_bin = (
        concat(lit(f"area{scale}="), floor(log("area") * scale)) for scale in (20, 4)
    )
    return [
        concat(title_context, lit(" "), coarse_bin),
        title_context,
        fine_bin,
        coarse_bin,
        lit(_FALLBACK_CONTEXT),
    ]
