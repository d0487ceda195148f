"""Check the operators that avoid all-pairs comparison against brute-force reference implementations."""

from decimal import Decimal
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from flatledger.operators.components import connected_components
from flatledger.operators.prices import find_comparables, repeat_sales_index
from flatledger.operators.same_flat import same_flat_clusters
from flatledger.operators.similar_titles import candidate_pairs, find_similar_titles
from tests.support import expected
from tests.support.tables import assert_same_rows, week

ADVERT_SCHEMA = (
    "id string, snapshot_date date, province string, city string, district string, street string, rooms int, "
    "floor int, price decimal(14,2), area decimal(8,2), rate double, title string"
)
ADVERT_DEFAULTS = {
    "province": "p",
    "city": "c",
    "district": "d",
    "street": "s",
    "rooms": 2,
    "floor": 1,
    "rate": 1.0,
}


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        components.update(
            dict.fromkeys(merged := components[a] | components[b], merged)
        )
    return components


def test_connected_components_on_long_path_star_and_cycle(spark):
    edges = [(n, n + 1) for n in range(120)] + [(500, n) for n in range(501, 560)]
    edges += [(900, 901), (901, 902), (902, 900)]
    labels = dict(
        connected_components(
            spark.createDataFrame([*edges, (7, 6), (999, 999)], "a int, b int")
        ).collect()
    )
    components = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert {
        node: {other for other in labels if labels[other] == label}
        for node, label in labels.items()
    } == components


def test_clusters_apply_area_and_price_tolerances_exactly(spark):
    rng, adverts = Random(5), []
    for street in range(150):
        price = Decimal(rng.randrange(2000, 4000) * 100)
        area = Decimal(rng.randrange(3000, 3100)) / 100
        other_price = price * Decimal("0.97") - rng.choice([0, 0, Decimal("0.01")])
        other_area = area + rng.choice([-1, 1]) * Decimal(
            rng.choice(["0", "0.5", "0.5", "0.51"])
        )
        adverts.append({"street": str(street), "price": price, "area": area})
        adverts.append(
            {"street": str(street), "price": other_price, "area": other_area}
        )
    for _ in range(400):
        price = Decimal(rng.randrange(200_000, 400_000))
        area = Decimal(rng.randrange(3000, 4000)) / 100
        adverts.append({"price": price, "area": area})
    adverts += [
        adverts[-1] | {name: None}
        for name in ("street", "floor", "rate")
        for _ in range(2)
    ]
    adverts = [
        ADVERT_DEFAULTS | advert | {"id": str(i)} for i, advert in enumerate(adverts)
    ]

    matches = [
        (a["id"], b["id"])
        for a, b in combinations(
            [advert for advert in adverts if None not in advert.values()], 2
        )
        if a["street"] == b["street"]
        and abs(a["area"] - b["area"]) <= Decimal("0.5")
        and abs(a["price"] - b["price"])
        <= Decimal("0.03") * max(a["price"], b["price"])
    ]
    components = find_connected_components(
        [advert["id"] for advert in adverts], matches
    )
    clusters_df = same_flat_clusters(
        spark.createDataFrame(adverts, ADVERT_SCHEMA), Decimal("0.5"), 3
    )
    expected_rows = [
        {"id": id, "cluster_id": min(ids), "cluster_size": len(ids)}
        for id, ids in components.items()
    ]
    assert_same_rows(clusters_df, expected_rows)


@pytest.mark.parametrize("threshold", [0.8, 0.55])
def test_finds_all_similar_titles_at_any_length(spark, threshold):
    rng = Random(7)
    titles = ["ＡＢ ²", "ab, 2", "z\N{COMBINING DOT ABOVE}ar", "ŻAR", "?!", "", None]
    vocabulary = [f"w{i}" for i in range(700)]
    for length in [*range(1, 42), 600]:
        words = rng.sample(vocabulary[: 2 * length + 3], length)
        for _ in range(6):
            sampled_words = rng.sample(words, length - rng.randint(0, length // 5 + 1))
            titles.append(
                " ".join(
                    sampled_words
                    + rng.sample(vocabulary, rng.randint(0, length // 9 + 1))
                )
            )
    adverts = [
        ADVERT_DEFAULTS | {"id": str(n), "title": title, "district": "de"[n % 11 == 10]}
        for n, title in enumerate(titles)
    ]
    pairs_df = find_similar_titles(
        spark.createDataFrame(adverts, ADVERT_SCHEMA), threshold
    )
    assert_same_rows(pairs_df, expected.find_similar_pairs(adverts, threshold))


def test_templated_titles_avoid_all_pairs_comparison(spark):
    location_exprs = [
        f"'{name}' as {name}" for name in ("province", "city", "district")
    ]
    title_expr = "concat('Osiedle Zielone lokal dwa pokoje nr ', id % 199999) as title"
    adverts_df = spark.range(200_000).selectExpr(
        "string(id) as id", *location_exprs, title_expr
    )
    assert_same_rows(
        find_similar_titles(adverts_df, 0.8),
        [{"id_a": "0", "id_b": "199999", "similarity": 1.0}],
    )


def test_comparables_break_ties_by_id(spark):
    rng = Random(9)
    areas = [30] * 20 + [29, 31] * 3 + [rng.randrange(35, 90) for _ in range(40)]
    adverts = [
        ADVERT_DEFAULTS | {"id": str(n), "area": Decimal(area), "price": Decimal(n)}
        for n, area in enumerate(areas)
    ]
    expected_rows = []
    for a in adverts:
        neighbours = sorted(
            (abs(a["area"] - b["area"]), b["id"], b["price"])
            for b in adverts
            if b is not a
        )
        for rank, (gap, other_id, price) in enumerate(neighbours[:5], 1):
            comparable = {
                "neighbour_rank": rank,
                "comparable_id": other_id,
                "area_gap": gap,
                "comparable_price": price,
            }
            expected_rows.append({"id": a["id"], "price": a["price"], **comparable})
    assert_same_rows(
        find_comparables(spark.createDataFrame(adverts, ADVERT_SCHEMA), 5),
        expected_rows,
    )


def test_repeat_sales_index_spans_gaps_and_is_null_for_disconnected_dates(spark):
    observations = [
        ("a", 0, 100),
        ("a", 2, 110),
        ("b", 2, 500),
        ("b", 3, 1000),
        ("c", 1, 7),
        ("c", 4, 8),
        ("d", 3, 1),
    ]
    adverts = [
        ADVERT_DEFAULTS | {"id": id, "snapshot_date": week(n), "price": Decimal(price)}
        for id, n, price in observations
    ]
    adverts.append(adverts[0] | {"id": "e", "province": "q"})
    index_df = repeat_sales_index(
        spark.createDataFrame(adverts, ADVERT_SCHEMA)
    ).orderBy("province", "snapshot_date")
    assert [row.price_index for row in index_df.collect()] == pytest.approx(
        [100, None, 110, 220, None, 100]
    )


@pytest.mark.parametrize("n_words", [23, 24, 60])
def test_unrelated_titles_yield_few_candidate_pairs_at_any_length(spark, n_words):
    rng = Random(n_words)
    vocabulary = [rng.getrandbits(63) for _ in range(300 * n_words // 24)]
    titles = [
        (title_id, sorted(rng.sample(vocabulary, n_words))) for title_id in range(1000)
    ]
    candidates_df = candidate_pairs(
        spark.createDataFrame(titles, "title int, words array<bigint>"), Fraction(4, 5)
    )
    assert candidates_df.count() < 25_000
