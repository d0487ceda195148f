import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flatledger.llm.queries import NEAREST_VECTORS_SQL, nearest_vectors
from flatledger.llm.top_k import SortedLists, top_inner_products

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries: dict, vectors: dict, k: int) -> list[tuple]:
    results = []
    for query_id, query in sorted(queries.items()):
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], start=1)
        ]
    return results


def duckdb_top_k(path: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.read_parquet(path).create_view("embeddings")
        return sorted(connection.sql(NEAREST_VECTORS_SQL).fetchall())


@settings(deadline=None)
@given(
    st.integers(0, 10**6),
    st.integers(1, 60),
    st.integers(0, 5),
    st.integers(1, 8),
    st.sampled_from([1, 3, 1000]),
)
def test_pruning_keeps_exactly_the_top_k_and_ties(seed, n_rows, n_dims, k, max_abs):
    rng = np.random.default_rng(seed)
    vectors, queries = (
        rng.integers(-max_abs, max_abs + 1, (n, n_dims)).astype(float)
        for n in (n_rows, 5)
    )
    allowed = rng.random((5, n_rows)) < 0.9
    actual = {
        query_index: rows.tolist()
        for query_index, rows, _ in SortedLists(vectors).contenders(queries, allowed, k)
    }
    for query_index, scores in enumerate(queries @ vectors.T):
        threshold = min(sorted(scores[allowed[query_index]])[-k:], default=0)
        assert (
            actual[query_index]
            == np.flatnonzero(allowed[query_index] & (scores >= threshold)).tolist()
        )


def test_scan_stops_early_when_no_other_row_can_reach_top_k():
    vectors = np.random.default_rng(0).integers(-10, 10, (1000, 4)).astype(float)
    vectors[[5, 700]] = [900, -900, 900, -900]
    [(_, rows, depth)] = SortedLists(vectors).contenders(
        np.array([[1.0, -1, 1, -1]]), np.ones((1, 1000), bool), 2
    )
    assert (rows.tolist(), depth) == ([5, 700], 750)


def test_blockwise_top_k_handles_ties_edge_cases_and_scores_beyond_double_precision(
    spark,
):
    vectors = dict(
        enumerate(np.random.default_rng(1).integers(-2, 3, (60, 3)).tolist())
    )
    vectors |= {100 + n: [2, 2, 2] for n in range(30)} | {
        -1: [],
        -2: [5],
        -3: [0, 0, 0, 0, 9],
    }
    vectors |= {200 + n: [2**30, n, 1] for n in range(3)}
    queries = {
        vec_id: vector
        for vec_id, vector in vectors.items()
        if vec_id % 3 == 0 or vec_id < 0
    }
    edge_case_rows = [
        (None, [1, 1, 1]),
        (300, None),
        (303, [9, None, 9]),
        (0, vectors[0]),
        (3, [7, 7, 7]),
    ]
    dfs = [
        spark.createDataFrame([*side.items(), *edge_case_rows], VECTORS_SCHEMA)
        for side in (queries, vectors)
    ]
    dfs = [df.selectExpr("*", "0 as score") for df in dfs]
    assert sorted(
        top_inner_products(*dfs, k=4, block_rows=16).collect()
    ) == brute_force_top_k(queries, vectors, 4)


@pytest.mark.parametrize("rows", [[], [(0, [1])]])
def test_returns_empty_result_without_candidates(spark, rows):
    df = spark.createDataFrame(rows, VECTORS_SCHEMA)
    assert top_inner_products(df, df, 10).collect() == []


def test_invalid_embeddings_are_excluded(spark, tmp_path):
    vectors = [
        [0.3, -0.0001],
        [float("nan"), 1.0],
        [None, 1.0],
        None,
        [float("-inf"), 1.0],
        [-0.7, 0.1],
        [0.0, 0.0],
    ]
    rows = [(100 * n, vector) for n, vector in enumerate(vectors)]
    spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    actual = sorted(nearest_vectors(spark, str(tmp_path)).collect())
    assert len(actual) == 6 and actual == duckdb_top_k(
        f"{tmp_path}/embeddings.parquet/*.parquet"
    )


@pytest.mark.parametrize(
    "huge, message",
    [(1e17, "vec_id 7 has a component"), (1e13, "vec_id 7 for query 0")],
)
def test_overflow_raises_instead_of_dropping_finite_vectors(
    spark, tmp_path, huge, message
):
    df = spark.createDataFrame(
        [(0, [9.0, 1.0]), (7, [huge, 1.0])], "vec_id bigint, embedding array<float>"
    )
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    with pytest.raises(Exception, match=message):
        nearest_vectors(spark, str(tmp_path)).collect()


def test_sample_matches_duckdb(spark, sample):
    result_df = nearest_vectors(spark, sample)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert sorted(result_df.collect()) == duckdb_top_k(f"{sample}/embeddings.parquet")
