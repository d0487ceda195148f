"""Exact top-k search by inner product, using the no-random-access (NRA) algorithm.

Rows are hash-partitioned into blocks, and each block keeps one sorted list per dimension. The lists are scanned from
both ends, since a negative query component favours the low end. Any unread value lies between the two scan
positions, which gives every score a lower and an upper bound. A query terminates as soon as no row outside its top k
can reach them, and only those k scores are then computed exactly (Fagin, Lotem and Naor, "Optimal Aggregation
Algorithms for Middleware", 2003). Spark merges the per-block results.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    format_string,
    lit,
    pmod,
    raise_error,
    sequence,
    transform,
    when,
)

from flatledger.llm.arrays import flatten_lists
from flatledger.operators.skew import top_k_per_key
from flatledger.scratch import Measured, materialize_with_stats
from flatledger.session import full_parallelism

BLOCK_ROWS = 16_384
# Maximum number of (query, row) pairs whose score bounds a task holds in memory at once.
MAX_BOUNDS_IN_MEMORY = 2**21


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component to floor(scale * x).

    Returns null if the vector is null or has a null or non-finite component. A finite vector is never dropped: a
    component that overflows 64 bits after scaling raises an error that includes the row's `vec_id`.
    """

    def scale_component(x: Column) -> Column:
        message = format_string(
            "vec_id %s has a component, %s, that is beyond 64 bits once scaled",
            "vec_id",
            x,
        )
        return when(F.abs(x * scale) < 2.0**63, floor(x * scale)).otherwise(
            raise_error(message)
        )

    doubles = transform(vector, lambda x: x.cast("double"))
    is_finite = forall(doubles, lambda x: coalesce(F.abs(x) < float("inf"), lit(False)))
    return when(is_finite, transform(doubles, scale_component))


def top_inner_products(
    queries_df: DataFrame,
    corpus_df: DataFrame,
    k: int,
    exclude_self: bool = True,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the top `k` rows of `corpus_df` for each query: `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and an integer `vector`; other columns are ignored. Ties go to the smaller vec_id.
    With `exclude_self`, a query never matches the row with its own id. Rows with a null id, vector or component are
    dropped. Rows are deduplicated by id, keeping the smallest vector. Shorter vectors are zero-padded.
    Scores are exact; one that overflows 64 bits raises an error that identifies both rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _clean_vectors(queries_df)
    corpus = _clean_vectors(corpus_df)
    n_query_blocks, n_row_blocks = (
        max(1, ceil(side.n_rows / block_rows)) for side in (queries, corpus)
    )
    n_tasks = full_parallelism(corpus_df.sparkSession)

    def group_by_tile(
        side: Measured,
        block_col: str,
        n_blocks: int,
        other_col: str,
        n_other_blocks: int,
    ):
        """Hash each row to one block on its own side and replicate it for every block on the other side."""
        blocks = {
            block_col: pmod(F.hash("vec_id"), lit(n_blocks)),
            other_col: sequence(lit(0), lit(n_other_blocks - 1)),
        }
        tiled_df = side.rows.withColumns(blocks).withColumn(
            other_col, explode(other_col)
        )
        return tiled_df.repartition(n_tasks, "query_block", "row_block").groupBy(
            "query_block", "row_block"
        )

    def search_tile(query_block: pa.Table, row_block: pa.Table) -> pa.Table:
        matches = np.array(
            list(
                _search_block(query_block, row_block.sort_by("vec_id"), k, exclude_self)
            ),
            np.int64,
        )
        return pa.table(list(matches.reshape(-1, 3).T), ["query_id", "vec_id", "score"])

    query_tiles = group_by_tile(
        queries, "query_block", n_query_blocks, "row_block", n_row_blocks
    )
    row_tiles = group_by_tile(
        corpus, "row_block", n_row_blocks, "query_block", n_query_blocks
    )
    candidates_df = query_tiles.cogroup(row_tiles).applyInArrow(
        search_tile, "query_id bigint, vec_id bigint, score bigint"
    )
    ranked_df = top_k_per_key(
        candidates_df, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return ranked_df.select("query_id", "rank", "vec_id", "score")


class SortedLists:
    """Per-dimension lists of (value, row) for one block, sorted by ascending value."""

    def __init__(self, vectors: np.ndarray):
        self._rows = np.argsort(vectors, axis=0, kind="stable")
        self._values = np.take_along_axis(vectors, self._rows, axis=0)

    def contenders(
        self, queries: np.ndarray, eligible_mask: np.ndarray, k: int
    ) -> Iterator[tuple[int, np.ndarray, int]]:
        """Yield each query's index, its top-k rows including ties, and the number of entries scanned per list.

        `eligible_mask` marks, for each query and row, whether the row may be returned.
        """
        n_rows, n_dimensions = self._values.shape
        seen_values = np.zeros_like(self._values)
        unseen_mask = np.ones_like(self._values)
        query_indices = np.arange(len(queries))
        rows = np.arange(n_rows)
        candidate_mask = eligible_mask
        low, high = 0, n_rows
        while len(query_indices):
            # Each iteration scans the outer three quarters of the unread range.
            step = ceil((high - low) * 3 / 8)
            for scan_range in (slice(low, low + step), slice(high - step, high)):
                cells = (self._rows[scan_range], np.arange(n_dimensions))
                seen_values[cells], unseen_mask[cells] = self._values[scan_range], 0
            low, high = low + step, max(high - step, low + step)

            weights = queries[query_indices]
            term_bounds = (
                weights * self._values[min(low, n_rows - 1)],
                weights * self._values[high - 1],
            )
            partial_scores = weights @ seen_values[rows].T
            missing_mask = unseen_mask[rows].T
            lower_bounds = np.where(
                candidate_mask,
                partial_scores + np.minimum(*term_bounds) @ missing_mask,
                -np.inf,
            )
            kth = max(len(rows) - k, 0)
            lower_bounds.partition(kth, axis=1)
            candidate_mask = candidate_mask & (
                partial_scores + np.maximum(*term_bounds) @ missing_mask
                >= lower_bounds[:, kth, None]
            )

            is_done = (candidate_mask.sum(axis=1) <= k) | (low == high)
            for i in np.flatnonzero(is_done):
                yield query_indices[i], rows[candidate_mask[i]], n_rows - (high - low)
            query_indices = query_indices[~is_done]
            candidate_mask = candidate_mask[~is_done]
            is_active_row = candidate_mask.any(axis=0)
            rows = rows[is_active_row]
            candidate_mask = candidate_mask[:, is_active_row]


def _clean_vectors(vectors_df: DataFrame) -> Measured:
    typed_df = vectors_df.select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    ).dropna()
    valid_df = typed_df.filter(forall("vector", lambda x: x.isNotNull()))
    return materialize_with_stats(
        valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    )


def _search_block(
    query_block: pa.Table, row_block: pa.Table, k: int, exclude_self: bool
) -> Iterator[tuple[int, int, int]]:
    """Yield (query_id, vec_id, score) for each query's top k rows. `row_block` must be sorted by id."""
    if not len(query_block) or not len(row_block):
        return
    query_ids = query_block["vec_id"].to_numpy()
    row_ids = row_block["vec_id"].to_numpy()
    queries, vectors = _to_matrices(query_block, row_block)
    sorted_lists = SortedLists(vectors)
    batch_size = max(1, MAX_BOUNDS_IN_MEMORY // len(vectors))
    for start in range(0, len(queries), batch_size):
        batch_ids = query_ids[start : start + batch_size]
        weights = queries[start : start + batch_size]
        eligible_mask = (batch_ids[:, None] != row_ids) | (not exclude_self)
        for query_index, rows, _ in sorted_lists.contenders(weights, eligible_mask, k):
            scores = vectors[rows] @ weights[query_index]
            for i in np.argsort(-scores, kind="stable")[:k]:
                query_id = int(batch_ids[query_index])
                vec_id = int(row_ids[rows[i]])
                score = int(scores[i])
                if not -(2**63) <= score < 2**63:
                    raise OverflowError(
                        f"the score of vec_id {vec_id} for query {query_id} is beyond 64 bits: {score}"
                    )
                yield query_id, vec_id, score


def _to_matrices(*blocks: pa.Table) -> list[np.ndarray]:
    """Convert blocks to zero-padded matrices of equal width: doubles if all sums are exact, else Python integers."""
    flattened = [flatten_lists(block["vector"].combine_chunks()) for block in blocks]
    width = max(int(np.diff(offsets).max()) for _, offsets in flattened)
    score_bound = width * np.prod(
        [np.abs(values.astype(float)).max(initial=1) for values, _ in flattened]
    )
    matrices = []
    for values, offsets in flattened:
        matrix = np.zeros((len(offsets) - 1, width), np.int64)
        matrix[np.arange(width) < np.diff(offsets)[:, None]] = values
        matrices.append(matrix.astype(float if score_bound < 2.0**52 else object))
    return matrices
