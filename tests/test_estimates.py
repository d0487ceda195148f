"""Tests for ML and approximate jobs: holdout accuracy, determinism and absence of data leakage."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pandas as pd
import pytest

from flatledger.models.segments import fit_centroids
from flatledger.plans import learning, market
from tests.support.tables import (
    collect_as_dicts,
    assert_same_rows,
    query,
    read_rows,
    week,
    write_tables,
)


def read_stored_metrics(spark, path):
    return spark.read.parquet(f"{path}/metrics").first()


def write_modified_store(source, folder, get_overrides=lambda row: {}):
    """Write a copy of the snapshot store with its rows shuffled and updated by `get_overrides`."""
    rows = [row | get_overrides(row) for row in read_rows(source, "listing_snapshots")]
    Random(4).shuffle(rows)
    return write_tables(
        folder,
        listing_snapshots=rows,
        snapshot_manifest=read_rows(source, "snapshot_manifest"),
    )


def held_out(source):
    adverts = pd.DataFrame(query(source, "market_listings"))
    first_seen = adverts.groupby("id").snapshot_date.min()
    return set(
        first_seen[first_seen.isin(sorted(set(adverts.snapshot_date))[-4:])].index
    )


def test_price_model(spark, sample, tmp_path):
    scored = (
        learning.price_model(spark, sample, str(tmp_path))
        .toPandas()
        .set_index("id")
        .sort_index()
    )
    adverts = (
        pd.DataFrame(query(sample, "latest_adverts"))
        .dropna(subset="rate")
        .set_index("id")
        .sort_index()
    )
    test_ids = held_out(sample)
    is_test = scored.is_test
    price = adverts.price.astype(float)
    assert scored.price.equals(adverts.price) and set(
        scored.index[is_test]
    ) == test_ids & set(adverts.index)

    error = (scored.predicted_price / price - 1).abs()[is_test].median()
    baseline = (
        (adverts.area.astype(float) * adverts.rate[~is_test].median() / price - 1)
        .abs()[is_test]
        .median()
    )
    assert error < 0.4 * baseline
    metrics = read_stored_metrics(spark, tmp_path / "price_model")
    assert (metrics.model_error, metrics.baseline_error) == pytest.approx(
        (error, baseline), rel=0.02
    )

    def perturb_test_price(row):
        return {"price": "987 654 zł"} if (row["id"] or "").strip() in test_ids else {}

    rescored = (
        learning.price_model(
            spark, write_modified_store(sample, tmp_path / "in", perturb_test_price)
        )
        .toPandas()
        .set_index("id")
    )
    assert rescored.predicted_price[scored.index[~is_test]].equals(
        scored.predicted_price[~is_test]
    )


def test_rooms_imputation(spark, sample, tmp_path):
    scored = (
        learning.rooms_imputation(spark, sample, str(tmp_path))
        .toPandas()
        .set_index("id")
        .sort_index()
    )
    test_ids = held_out(sample)
    labeled = scored.dropna(subset="rooms")
    train = labeled[~labeled.is_test]
    test = labeled[labeled.is_test]
    assert (
        len(scored) == len(query(sample, "latest_adverts"))
        and set(scored.index[scored.is_test]) == test_ids
    )
    assert set(scored.predicted_rooms) <= set(train.rooms)
    assert (scored.filled_rooms == scored.rooms.fillna(scored.predicted_rooms)).all()

    accuracy = (test.predicted_rooms == test.rooms).mean()
    baseline = (test.rooms == train.rooms.mode()[0]).mean()
    assert accuracy > baseline + 0.3
    metrics = read_stored_metrics(spark, tmp_path / "rooms_model")
    assert (metrics.model_accuracy, metrics.baseline_accuracy) == pytest.approx(
        (accuracy, baseline)
    )

    def perturb_test_label(row):
        return {"rooms": "9"} if (row["id"] or "").strip() in test_ids else {}

    rescored = (
        learning.rooms_imputation(
            spark, write_modified_store(sample, tmp_path / "in", perturb_test_label)
        )
        .toPandas()
        .set_index("id")
    )
    assert rescored.predicted_rooms.sort_index().equals(scored.predicted_rooms)


def test_ending_risk_model(spark, sample, tmp_path):
    key_columns = ["snapshot_date", "id"]
    scored_df = learning.ending_risk_model(spark, sample, str(tmp_path))
    listing_keys = {
        (row["snapshot_date"], row["id"]) for row in query(sample, "market_listings")
    }
    dates = sorted({day for day, _ in listing_keys})[-5:]
    next_date = dict(zip(dates, [*dates[1:], None]))
    expected_labels = [
        {
            "snapshot_date": day,
            "id": id,
            "ended": next_date[day] and (next_date[day], id) not in listing_keys,
        }
        for day, id in listing_keys
        if day in dates
    ]
    assert_same_rows(scored_df.drop("risk"), expected_labels)

    labeled = scored_df.dropna().toPandas().set_index(key_columns).sort_index()
    n_ended = labeled.ended.sum()
    n_active = (~labeled.ended).sum()
    auc = (
        (labeled.risk.rank()[labeled.ended].sum() - n_ended * (n_ended + 1) / 2)
        / n_ended
        / n_active
    )
    assert auc > 0.58 and abs(labeled.risk.mean() - labeled.ended.mean()) < 0.02
    assert read_stored_metrics(spark, tmp_path / "ending_model").auc == pytest.approx(
        auc, abs=0.001
    )

    def perturb_latest_snapshot(row):
        return (
            {"price": "987 654 zł", "id": f"x{row['id']}"}
            if row["snapshot_date"] == dates[-1]
            else {}
        )

    rescored_df = learning.ending_risk_model(
        spark, write_modified_store(sample, tmp_path / "in", perturb_latest_snapshot)
    )
    assert (
        rescored_df.dropna()
        .toPandas()
        .set_index(key_columns)
        .sort_index()
        .risk.equals(labeled.risk)
    )


@pytest.mark.parametrize(
    "job, sound",
    [
        (learning.price_model, "predicted_price between 1 and 1e12"),
        (learning.rooms_imputation, "predicted_rooms > 0"),
        (learning.ending_risk_model, "risk between 0 and 1"),
    ],
)
def test_predictions_are_in_range_for_edge_case_rows(spark, awkward, job, sound):
    scored_df = job(spark, awkward)
    assert scored_df.where(sound).count() == scored_df.count() > 0


def test_empty_training_set_raises(spark, awkward):
    with pytest.raises(ValueError, match="nothing is left to learn from"):
        learning.price_model(spark, awkward, test_dates=99)


def test_market_segments(spark, sample, tmp_path):
    segments_df = learning.market_segments(spark, sample, str(tmp_path))
    assignments = segments_df.toPandas().set_index("id").sort_index()
    adverts = (
        pd.DataFrame(query(sample, "latest_adverts"))
        .dropna(subset="rate")
        .set_index("id")
        .sort_index()
    )
    log_features = np.log(adverts[["area", "rate"]].to_numpy(float))
    points = assignments[["z_area", "z_rate"]].to_numpy()
    assert points == pytest.approx(
        (log_features - log_features.mean(axis=0)) / log_features.std(axis=0), abs=1e-9
    )

    centroids = assignments.groupby("segment").mean()
    assert (
        list(centroids.index) == [1, 2, 3, 4, 5]
        and centroids.z_area.is_monotonic_increasing
    )
    distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(points)), assignments.segment - 1]
    assert (
        assigned_distances == distances.min(axis=1)
    ).mean() >= 0.99 and assigned_distances.sum() < 0.3 * (points**2).sum()
    sizes_df = spark.read.parquet(f"{tmp_path}/segments").select("segment", "n_adverts")
    assert dict(sizes_df.collect()) == Counter(assignments.segment)
    assert_same_rows(
        learning.market_segments(spark, write_modified_store(sample, tmp_path / "in")),
        collect_as_dicts(segments_df),
    )


@pytest.mark.parametrize(
    "areas, n_segments",
    [
        (["40"] * 3, 1),
        (["40", "40", "50", "60"], 3),
        (["40", "40.01", "40.02", "40.03", "140"], 5),
    ],
)
def test_segment_count_is_limited_only_by_distinct_points(
    spark, tmp_path, areas, n_segments
):
    snapshot = {"search_id": 1, "feed": "single", "snapshot_date": week(0)}
    rows = [
        snapshot | {"line_no": n, "id": str(n), "price": "300000zł", "area": f"{a}m²"}
        for n, a in enumerate(areas)
    ]
    source = write_tables(
        tmp_path, listing_snapshots=rows, snapshot_manifest=[snapshot]
    )
    segments_df = learning.market_segments(spark, source)
    segments_by_area = [row.segment for row in segments_df.orderBy("z_area").collect()]
    assert segments_by_area == sorted(segments_by_area) and set(
        segments_by_area
    ) == set(range(1, n_segments + 1))


@pytest.mark.parametrize("tables", ["awkward", "sample"])
def test_approx_price_quantiles(spark, request, tables):
    source = request.getfixturevalue(tables)
    prices_by_group = defaultdict(list)
    for advert in query(source, "market_listings"):
        if advert["price"] is not None:
            prices_by_group[
                advert["province"], advert["snapshot_date"].replace(day=1)
            ].append(advert["price"])
    estimates = market.approx_price_quantiles(spark, source).collect()
    assert {row[:3] for row in estimates} == {
        (*group, percent)
        for group in prices_by_group
        for percent in (10, 25, 50, 75, 90)
    }
    for row in estimates:
        prices, quantile = prices_by_group[row.province, row.month], row.percent / 100
        assert row.n_prices == len(prices) and row.price in prices
        assert sum(price < row.price for price in prices) <= (quantile + 0.01) * len(
            prices
        )
        assert sum(price <= row.price for price in prices) >= (quantile - 0.01) * len(
            prices
        )


@pytest.mark.parametrize("tables", ["awkward", "sample"])
def test_approx_distinct_adverts(spark, request, tables):
    source = request.getfixturevalue(tables)
    ids_by_group = defaultdict(list)
    for row in query(source, "typed_listings"):
        month = row["snapshot_date"].replace(day=1)
        for group in [
            ("month", row["province"], month),
            ("province", row["province"], None),
            ("all", None, None),
        ]:
            if row["id"]:
                ids_by_group[group].append(row["id"])
    estimates = {
        row[:3]: row for row in market.approx_distinct_adverts(spark, source).collect()
    }
    assert estimates.keys() == ids_by_group.keys()
    for group, row in estimates.items():
        assert (row.n_rows, row.n_adverts) == (
            len(ids_by_group[group]),
            pytest.approx(len(set(ids_by_group[group])), rel=0.03),
        )


def test_fit_centroids_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr("flatledger.models.segments.MOST_STEPS", 1)
    monkeypatch.setattr("flatledger.models.segments.SETTLED_SHARE", -1)
    points_df = spark.range(20).selectExpr(
        "id", "id / 10 as z_area", "id % 3 / 3 as z_rate"
    )
    with pytest.raises(RuntimeError, match="not settled"):
        fit_centroids(points_df, 2)
