"""Logistic regression for the risk that an advert is delisted within a week, using point-in-time features."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    avg,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    exp,
    floor,
    get,
    isnull,
    lead,
    lit,
    log,
    log1p,
    sort_array,
    struct,
    try_divide,
    when,
)

from flatledger.models.linear import clip, fit_weights, linear_predictor
from flatledger.operators.skew import join_lookup
from flatledger.schema import CITY_KEY, MULTI
from flatledger.scratch import materialize
from flatledger.sources.files import write_table

# Risk scores are bucketed into this many bins to compute ROC AUC without a global sort of the adverts.
RISK_BINS = 10_000


def build_labelled_examples(adverts_df: DataFrame, dates: list[date]) -> DataFrame:
    """Return advert snapshots with the model inputs and the `ended` label, which is null on the last of `dates`."""
    advert_window = Window.partitionBy("id").orderBy("snapshot_date")
    all_dates = lit(dates).cast("array<date>")
    next_date = get(
        all_dates, array_position(all_dates, col("snapshot_date")).cast("int")
    )
    labelled_df = materialize(
        adverts_df.select(
            "snapshot_date",
            "id",
            *CITY_KEY,
            "feed",
            "area",
            "n_searches",
            log("rate").cast("decimal(18,12)").alias("log_rate"),
            datediff("snapshot_date", F.min("snapshot_date").over(advert_window)).alias(
                "days_known"
            ),
            when(
                next_date.isNotNull(),
                ~lead("snapshot_date").over(advert_window).eqNullSafe(next_date),
            ).alias("ended"),
        )
    )
    city_date_key = [*CITY_KEY, "snapshot_date"]
    city_avg_df = labelled_df.groupBy(*city_date_key).agg(
        avg("log_rate").alias("city_log_rate")
    )
    return join_lookup(labelled_df, city_avg_df, city_date_key, ["id"], "left")


def train(labelled_df: DataFrame, path: str) -> None:
    """Fit the model on `build_labelled_examples` rows with a non-null label, and save it to `path`."""
    regression = LogisticRegression(family="binomial", regParam=0.001, tol=1e-5)
    write_table(
        fit_weights(regression, labelled_df, _feature_columns(), col("ended")),
        f"{path}/weights",
    )


def score(examples_df: DataFrame, path: str) -> DataFrame:
    """Add a `risk` column to `build_labelled_examples` rows, using the model saved at `path`."""
    log_odds = linear_predictor(
        examples_df.sparkSession, f"{path}/weights", _feature_columns()
    )
    return examples_df.withColumn("risk", 1 / (1 + exp(-log_odds)))


def evaluate(scored_df: DataFrame) -> DataFrame:
    """Compute ROC AUC, the mean predicted risk and the observed share of adverts that ended."""
    by_bin = scored_df.dropna(subset="ended").groupBy(
        floor(col("risk") * RISK_BINS).alias("bin")
    )
    counts_df = by_bin.agg(
        count_if("ended").alias("ended"),
        count("*").alias("n"),
        F.sum("risk").alias("risk"),
    )

    def accumulate_bin(acc: Column, current_bin: Column) -> Column:
        """Accumulate concordant pairs: a positive outranks all negatives in lower bins and half of those in its own."""
        n_negatives = current_bin.n - current_bin.ended
        concordant_pairs = acc.outranked + current_bin.ended * (
            acc.stayed + n_negatives / 2
        )
        return struct(
            (acc.stayed + n_negatives).alias("stayed"),
            concordant_pairs.alias("outranked"),
        )

    initial_acc = struct(lit(0.0).alias("stayed"), lit(0.0).alias("outranked"))
    auc_totals = aggregate(
        sort_array(collect_list(struct("bin", "ended", "n"))),
        initial_acc,
        accumulate_bin,
    )
    return counts_df.agg(
        F.sum("n").alias("n_test_rows"),
        try_divide(auc_totals.outranked, auc_totals.stayed * F.sum("ended")).alias(
            "auc"
        ),
        (F.sum("risk") / F.sum("n")).alias("mean_risk"),
        (F.sum("ended") / F.sum("n")).alias("ended_share"),
    )


def _feature_columns() -> dict[str, Column]:
    return {
        "log_area": clip(log("area"), 2, 6),
        "area_unknown": isnull(log("area")),
        "in_investment": col("feed") == MULTI,
        "log_weeks_known": log1p(col("days_known") / 7),
        "dearer_than_city": clip(
            (col("log_rate") - col("city_log_rate")).cast("double"), -1, 1
        ),
        "rate_unknown": isnull("log_rate"),
        "in_several_searches": col("n_searches") > 1,
    }
