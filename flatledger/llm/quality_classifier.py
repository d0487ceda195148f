"""Quality classifier using kernel ridge regression on text statistics, with probability calibration.

Random Fourier features approximate the Gaussian kernel (Rahimi and Recht, "Random Features for Large-Scale Kernel
Machines", 2007). Each partition computes partial sums of the normal equations, so training uses all labelled rows
while collecting only fixed-size matrices to the driver. The sums are tracked per fold, which provides out-of-fold
scores for isotonic calibration without a second fit.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    lit,
    pmod,
    std,
    struct,
    xxhash64,
)

from flatledger.llm.columns import map_texts, with_struct_fields
from flatledger.llm.text_statistics import (
    STATISTICS,
    statistics_column,
    text_statistics,
)
from flatledger.operators.skew import can_broadcast
from flatledger.scratch import Measured, materialize_with_stats
from flatledger.session import rows_per_task

N_FOLDS = 3
# Number of bins per unit of ridge score in the calibration histogram.
CALIBRATION_STEPS = 500
# Lower bound on the standard deviation, so that a near-constant statistic cannot dominate the kernel distance.
MIN_SPREAD = 0.05


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features whose inner product approximates a Gaussian kernel on standardized statistics.

    Statistics are clipped to the training range, so an out-of-range text is scored like the nearest training examples.
    """

    low: np.ndarray
    high: np.ndarray
    frequencies: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = np.clip(statistics, self.low, self.high) @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(angles.shape[1])


@dataclass(frozen=True)
class QualityModel:
    """Ridge regression `weights` and a monotonic calibration curve from ridge scores (`knots`) to `probabilities`."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, statistics: np.ndarray) -> np.ndarray:
        # Round off floating-point noise that depends on summation order.
        return np.interp(
            self.features(statistics) @ self.weights, self.knots, self.probabilities
        ).round(9)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    n_frequencies: int = 128,
    bandwidth: float = 4.0,
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on all `documents` (doc_id, text) that have a matching row in `labels` (doc_id, quality).

    `bandwidth` is the kernel width in standard deviations. Labels other than 0 and 1 and labels with no matching
    document are ignored; multiple labels for a doc_id are averaged. Every labelled row is a training example,
    including duplicates. If only one class is present, every text scores as that class. With no training examples,
    every text scores 0.5.
    """
    examples = _build_training_examples(documents, labels)
    low, high, stddev = (
        np.nan_to_num(np.array(examples.metrics[name], float))
        for name in ("low", "high", "spread")
    )
    directions = np.random.default_rng(seed).standard_normal(
        (len(STATISTICS), n_frequencies)
    )
    features = FourierFeatures(
        low, high, directions / (bandwidth * np.maximum(stddev, MIN_SPREAD))[:, None]
    )
    if not examples.n_rows:
        return QualityModel(
            features, np.zeros(2 * n_frequencies), np.zeros(1), np.full(1, 0.5)
        )

    train_df = examples.rows.coalesce(
        ceil(examples.n_rows / rows_per_task(documents.sparkSession))
    )
    fold_sums = _normal_equations(train_df, features, examples.metrics["prior"])
    total = fold_sums.sum(axis=0)
    out_of_fold_weights = np.stack(
        [_solve_ridge(total - fold_sum, ridge) for fold_sum in fold_sums]
    )
    knots, probabilities = fit_isotonic_curve(
        *_score_histogram(train_df, features, out_of_fold_weights)
    )
    return QualityModel(features, _solve_ridge(total, ridge), knots, probabilities)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add a `score` column with the probability that quality is 1, computed only from each document's full text.

    Null text is scored as empty text, and duplicate rows get the same score. An existing `score` column is replaced.
    """
    return with_struct_fields(documents, struct(_score_column(model).alias("score")))


def filter_by_quality(
    documents: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Return documents whose `score_quality` score is at least `min_score`, keeping duplicates and input columns."""
    return documents.filter(_score_column(model) >= min_score)


def fit_isotonic_curve(
    scores: np.ndarray, positives: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators on ascending scores. Return each block's endpoints and the positive rate at each."""
    blocks = []
    for score, n_positive, n in zip(scores, positives, counts):
        first = score
        while blocks and blocks[-1][2] * n >= n_positive * blocks[-1][3]:
            first, _, prev_n_positive, prev_n = blocks.pop()
            n_positive, n = n_positive + prev_n_positive, n + prev_n
        blocks.append((first, score, n_positive, n))
    curve = {
        knot: n_positive / n
        for first, last, n_positive, n in blocks
        for knot in (first, last)
    }
    return np.array(list(curve)), np.array(list(curve.values()))


def _score_column(model: QualityModel) -> Column:
    return map_texts(
        lambda chunks: (
            pa.array(model.score(text_statistics(texts))) for texts in chunks
        ),
        "double",
    )


def _build_training_examples(documents: DataFrame, labels: DataFrame) -> Measured:
    """Materialize (fold, statistics, quality) for labelled rows. Text is never shuffled, however large `labels` is."""
    valid_labels = labels.select("doc_id", col("quality").cast("double")).filter(
        col("quality").isin(0, 1)
    )
    doc_labels = materialize_with_stats(
        valid_labels.groupBy("doc_id").agg(avg("quality").alias("quality"))
    )
    texts = documents.select("doc_id", "text")
    if can_broadcast(doc_labels):
        joined = texts.join(broadcast(doc_labels.rows), "doc_id").withColumn(
            "statistics", statistics_column()
        )
    else:
        joined = texts.withColumn("statistics", statistics_column()).join(
            doc_labels.rows.hint("merge"), "doc_id"
        )

    def agg_stats(agg_func) -> Column:
        return array(*(agg_func(col("statistics")[i]) for i in range(len(STATISTICS))))

    examples = joined.select(
        pmod(xxhash64("doc_id"), lit(N_FOLDS)).alias("fold"), "statistics", "quality"
    )
    return materialize_with_stats(
        examples,
        low=agg_stats(F.min),
        high=agg_stats(F.max),
        spread=agg_stats(std),
        prior=avg("quality"),
    )


def _normal_equations(
    examples: DataFrame, features: FourierFeatures, prior: float
) -> np.ndarray:
    """Compute Z'[Z y] for each fold, where Z is the feature matrix and y holds the centred labels."""
    n_features = 2 * features.frequencies.shape[1]
    shape = (N_FOLDS, n_features, n_features + 1)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            folds, feature_matrix, quality = _unpack_batch(batch, features)
            augmented = np.column_stack([feature_matrix, quality - prior])
            for fold in range(N_FOLDS):
                sums[fold] += feature_matrix[folds == fold].T @ augmented[folds == fold]
        yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    partial_sums = examples.mapInArrow(sum_partition, "cell bigint, value double")
    totals = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    return totals.sort_by("cell")["value"].to_numpy().reshape(shape)


def _solve_ridge(equations: np.ndarray, ridge: float) -> np.ndarray:
    return np.linalg.solve(
        equations[:, :-1] + ridge * np.eye(len(equations)), equations[:, -1]
    )


def _score_histogram(
    examples: DataFrame, features: FourierFeatures, weights: np.ndarray
) -> list[np.ndarray]:
    """Return the binned out-of-fold scores in ascending order, with the label sum and row count for each bin."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            folds, feature_matrix, quality = _unpack_batch(batch, features)
            bins = np.round(
                np.clip((feature_matrix * weights[folds]).sum(axis=1), -2, 2)
                * CALIBRATION_STEPS
            )
            yield pa.record_batch(
                {"score": bins / CALIBRATION_STEPS, "quality": quality}
            )

    scored = examples.mapInArrow(score_partition, "score double, quality double")
    histogram = scored.groupBy("score").agg(F.sum("quality"), count("*")).toArrow()
    return [column.to_numpy() for column in histogram.sort_by("score").columns]


def _unpack_batch(
    batch: pa.RecordBatch, features: FourierFeatures
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    statistics = batch["statistics"].flatten().to_numpy().reshape(-1, len(STATISTICS))
    return batch["fold"].to_numpy(), features(statistics), batch["quality"].to_numpy()
