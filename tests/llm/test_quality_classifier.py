import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from flatledger.llm.quality_classifier import (
    FourierFeatures,
    fit_quality_model,
    fit_isotonic_curve,
    filter_by_quality,
    score_quality,
)
from flatledger.llm.queries import quality_scores
from flatledger.llm.text_statistics import STATISTICS, text_statistics
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_text_statistics_are_independent_of_batching():
    texts = ["A b!\nA b!\nlong 12#", *(text or "" for text in EDGE_CASE_TEXTS)]
    batch_stats = text_statistics(pa.array(texts))
    assert np.allclose(
        batch_stats, [text_statistics(pa.array([text]))[0] for text in texts]
    )
    ratios = dict(zip(STATISTICS, batch_stats[0] ** 2))
    expected = {
        "capitals": 2 / 18,
        "symbols": 1 / 18,
        "repeated_words": 2 / 6,
        "repeated_word_pairs": 1 / 6,
    }
    assert {name: ratios[name] for name in expected} == pytest.approx(expected)
    assert not batch_stats[1].any()


def test_features_approximate_the_gaussian_kernel():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(20, 3))
    features = FourierFeatures(
        points.min(0), points.max(0), rng.standard_normal((3, 20_000))
    )(points)
    assert np.allclose(
        features @ features.T,
        np.exp(-((points[:, None] - points) ** 2).sum(2) / 2),
        atol=0.03,
    )


def test_isotonic_calibration_matches_min_max_formula():
    rng = np.random.default_rng(0)
    counts = rng.integers(1, 6, 25)
    positives = rng.binomial(counts, np.linspace(0.1, 0.9, 25))
    scores = np.arange(25.0)
    expected = [
        max(
            min(positives[a:b].sum() / counts[a:b].sum() for b in range(i + 1, 26))
            for a in range(i + 1)
        )
        for i in range(25)
    ]
    assert np.allclose(
        np.interp(scores, *fit_isotonic_curve(scores, positives, counts)), expected
    )


def test_distributed_fit_matches_ridge_solution_and_scores_edge_case_rows(
    spark, split_everything
):
    texts = [
        (
            random_text(n, 50 + n)
            if n % 3
            else random_text(n, 50 + n).upper().replace(" ", "!! ")
        )
        for n in range(90)
    ]
    quality = np.array([n % 3 > 0 for n in range(90)], float)
    edge_case_labels = [(1, 1), (2, None), (4, 7), (None, 0), (999, 0)]
    labels_df = spark.createDataFrame(
        [*enumerate(map(int, quality)), *edge_case_labels], LABEL_SCHEMA
    )
    null_id_rows = [
        (None, text)
        for text in [*EDGE_CASE_TEXTS, random_text(0, 400_000), texts[0], texts[0]]
    ]
    df = documents(spark, [*enumerate(texts), *null_id_rows]).selectExpr(
        "*", "'mine' as score", "0 as quality"
    )
    model = fit_quality_model(df, labels_df, ridge=0.5)

    features = model.features(text_statistics(pa.array(texts)))
    weights = np.linalg.solve(
        features.T @ features + 0.5 * np.eye(256),
        features.T @ (quality - quality.mean()),
    )
    assert np.allclose(model.weights, weights)
    scores = np.array([row.score for row in score_quality(df, model).collect()])
    assert ((scores >= 0) & (scores <= 1)).all() and scores[-1] == scores[-2] == scores[
        0
    ]
    assert np.array_equal(scores[:90] >= 0.3, quality)
    assert filter_by_quality(df, model, 0.3).collect() == [
        row for row, score in zip(df.collect(), scores) if score >= 0.3
    ]


def test_calibrated_scores_match_kernel_ridge_and_min_max_formula(spark):
    rng = np.random.default_rng(1)
    texts = [random_text(n, 40).replace(" ", "!! ", n % 20) for n in range(60)]
    quality = (np.arange(60) % 20 + rng.normal(0, 5, 60) < 10).astype(int)
    df = documents(spark, enumerate(texts))
    model = fit_quality_model(
        df, spark.createDataFrame(enumerate(quality.tolist()), LABEL_SCHEMA)
    )
    folds = np.array(
        [row[0] for row in df.selectExpr("pmod(xxhash64(doc_id), 3)").collect()]
    )
    features = model.features(text_statistics(pa.array(texts)))

    def ridge_scores(train_mask):
        kernel = features @ features[train_mask].T
        return kernel @ np.linalg.solve(
            kernel[train_mask] + 0.1 * np.eye(train_mask.sum()),
            quality[train_mask] - quality.mean(),
        )

    def positive_rate(low, high):
        return quality[(held_out_scores >= low) & (held_out_scores <= high)].mean()

    held_out_scores = (
        np.round(
            500 * np.choose(folds, [ridge_scores(folds != fold) for fold in range(3)])
        )
        / 500
    )
    knots = np.unique(held_out_scores)
    rates = [
        max(
            min(positive_rate(low, high) for high in knots[i:])
            for low in knots[: i + 1]
        )
        for i in range(len(knots))
    ]
    scores = [row.score for row in score_quality(df, model).collect()]
    assert len(set(rates)) > 2 and np.allclose(
        scores, np.interp(ridge_scores(folds >= 0), knots, rates), atol=1e-6
    )


@pytest.mark.parametrize(
    "labels, expected", [([], 0.5), ([(1, 1)], 1.0), ([(1, 0), (2, 0)], 0.0)]
)
def test_too_few_labels(spark, labels, expected):
    df = documents(spark, [(1, "some words"), (2, None), (3, "other")])
    model = fit_quality_model(df, spark.createDataFrame(labels, LABEL_SCHEMA))
    assert [row.score for row in score_quality(df, model).collect()] == [expected] * 3
    assert score_quality(df.limit(0), model).collect() == []


def test_held_out_labels_are_predicted_without_leaking_into_training(
    spark, sample, tmp_path
):
    labels = pq.read_table(f"{sample}/labels.parquet").to_pandas().set_index("doc_id")
    scored = quality_scores(spark, sample).toPandas().set_index("doc_id").sort_index()
    assert scored.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scored.index
    ]
    test_set = scored[scored.held_out].join(labels, how="inner")
    assert (test_set.predicted == test_set.quality).groupby(
        test_set.quality
    ).mean().min() >= 0.9

    labels.loc[test_set.index, "quality"] ^= 1
    labels.reset_index().to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample}/documents.parquet")
    rescored = (
        quality_scores(spark, str(tmp_path)).toPandas().set_index("doc_id").sort_index()
    )
    assert np.allclose(rescored.score, scored.score)
