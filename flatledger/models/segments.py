"""Market segmentation using k-means on standardized log area and log rate.

MLlib's k-means initializes from a sample that depends on partitioning, and may converge to a poor local
optimum. This module instead tries several initializations on a fixed-size histogram, which takes one pass and is
independent of partitioning. The best one is then refined on all adverts, with one aggregation per iteration.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    count,
    expr,
    floor,
    lit,
    log,
    stddev_pop,
    struct,
)

from flatledger.models.linear import clip

Point = tuple[float, float]

FEATURE_COLUMNS = ["z_area", "z_rate"]
# Number of histogram bins per standard deviation, and on each side of the mean.
CELLS_PER_UNIT = 8
CELLS_PER_SIDE = 64
N_STARTS = 10
MOST_STEPS = 100
SETTLED_SHARE = 0.01
ROUNDING_TOLERANCE = 1e-20


def fit_scaler(adverts: DataFrame) -> dict[str, float]:
    """Compute the mean and population standard deviation of log area and log rate."""
    agg_funcs = {"mean": avg, "deviation": stddev_pop}
    columns = [
        _round_aggregate(coalesce(agg_func(log(name)), lit(0.0))).alias(
            f"log_{name}_{label}"
        )
        for name in ("area", "rate")
        for label, agg_func in agg_funcs.items()
    ]
    return adverts.agg(*columns).first().asDict()


def standardize(adverts: DataFrame, scaler: dict[str, float]) -> DataFrame:
    """Return the z-scores of each advert's log area and log rate."""

    def z_score(name: str) -> Column:
        mean = scaler[f"log_{name}_mean"]
        stddev = scaler[f"log_{name}_deviation"]
        return ((log(name) - mean) / stddev if stddev else lit(0.0)).alias(f"z_{name}")

    return adverts.select("id", z_score("area"), z_score("rate"))


def fit_centroids(points: DataFrame, k: int) -> list[Point]:
    """Fit the centroids of `k` non-empty segments, ordered by each segment's mean `z_area`.

    Returns fewer only if there are fewer than `k` distinct points. Raises `RuntimeError` if they do not converge.
    """
    centroids = _init_centroids(points, k)
    if not centroids:
        return []
    for _ in range(MOST_STEPS):
        segments = _describe_segments(points, centroids)
        new_centroids = [tuple(segment.mean) for segment in segments]
        centroids = [centroids[segment.number - 1] for segment in segments]
        outlier = max(segment.farthest for segment in segments)
        if len(segments) < k and outlier.distance > ROUNDING_TOLERANCE:
            new_centroids.append(tuple(outlier.point))
        elif _reassigned_fraction(points, centroids, new_centroids) <= SETTLED_SHARE:
            return centroids
        centroids = new_centroids
    raise RuntimeError(f"the segments have not settled after {MOST_STEPS} steps")


def _describe_segments(points: DataFrame, centroids: list[Point]) -> list[Row]:
    """Return the non-empty segments sorted by `mean`, each with its `number` and `farthest` point."""
    distance = array_min(_squared_distances(centroids)).alias("distance")
    segments = points.groupBy(nearest_centroid(centroids).alias("number")).agg(
        struct(*(_round_aggregate(avg(feature)) for feature in FEATURE_COLUMNS)).alias(
            "mean"
        ),
        F.max(struct(distance, struct(*FEATURE_COLUMNS).alias("point"))).alias(
            "farthest"
        ),
    )
    return sorted(segments.collect(), key=lambda segment: segment.mean)


def _reassigned_fraction(
    points: DataFrame, centroids: list[Point], new_centroids: list[Point]
) -> float:
    return points.agg(
        avg(
            (nearest_centroid(centroids) != nearest_centroid(new_centroids)).cast("int")
        )
    ).first()[0]


def nearest_centroid(centroids: list[Point]) -> Column:
    """Return the 1-based index of the nearest centroid."""
    distances = _squared_distances(centroids)
    return array_position(distances, array_min(distances)).cast("int")


def _squared_distances(centroids: list[Point]) -> Column:
    """Return an array of the squared distances to each centroid."""
    distance_exprs = ", ".join(
        f"pow(z_area - ({x!r}D), 2) + pow(z_rate - ({y!r}D), 2)" for x, y in centroids
    )
    return expr(f"array({distance_exprs})").cast("array<double>")


def _round_aggregate(aggregate: Column) -> Column:
    """Round away the floating-point noise that depends on summation order."""
    return F.round(aggregate, 12)


def _init_centroids(points: DataFrame, k: int) -> list[Point]:
    """Return the centroids from the best of several weighted k-means runs on a histogram of the points."""
    cell = array(
        *(
            clip(floor(col(feature) * CELLS_PER_UNIT), -CELLS_PER_SIDE, CELLS_PER_SIDE)
            for feature in FEATURE_COLUMNS
        )
    )
    histogram = points.groupBy(cell.alias("cell")).agg(
        *(_round_aggregate(avg(feature)) for feature in FEATURE_COLUMNS), count("*")
    )
    cell_stats = np.array(sorted(histogram.drop("cell").collect())).reshape(-1, 3)
    cells = cell_stats[:, :2]
    weights = cell_stats[:, 2]
    if len(cells) <= k:
        return [tuple(cell) for cell in cells.tolist()]
    rng = np.random.default_rng(0)
    _, centroids = min(_run_k_means(cells, weights, k, rng) for _ in range(N_STARTS))
    return centroids


def _run_k_means(
    cells: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, list[Point]]:
    """Run weighted k-means once with k-means++ initialization. Return the sum of squared distances and the centroids."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((cells[:, None, :] - centroids) ** 2).sum(axis=2)

    centroids, sampling_weights = np.empty((0, 2)), weights
    while len(centroids) < k:
        centroids = np.vstack(
            [centroids, rng.choice(cells, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * squared_distances(centroids).min(axis=1)
    for _ in range(MOST_STEPS):
        labels = squared_distances(centroids).argmin(axis=1)
        previous_centroids = centroids.copy()
        for label in np.unique(labels):
            centroids[label] = np.average(
                cells[labels == label], axis=0, weights=weights[labels == label]
            )
        if np.array_equal(centroids, previous_centroids):
            break
    return float(weights @ squared_distances(centroids).min(axis=1)), [
        tuple(centroid) for centroid in centroids.tolist()
    ]
