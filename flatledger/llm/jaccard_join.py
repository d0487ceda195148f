"""Exact Jaccard similarity self-join of documents on their word shingles, using prefix trees (tries).

1. Deduplicate documents with identical shingle sets into a single set.
2. Filter out sets with too many unique shingles to reach the similarity threshold. Counting only a fixed fraction of
   the hash range rules out most of a corpus at a fraction of the shuffle cost, with no false negatives.
3. Count the shingles of the remaining sets and sort them into a global order, rarest first.
4. Group sets that are likely to be similar into tries of bounded size. Each set then probes every trie with which
   it shares a prefix token, as any two similar sets must (Xiao et al., "Efficient Similarity Joins for Near
   Duplicate Detection", 2008). Common lines and passages sort last, so they generate no probes.
5. Each task traverses a trie with a bounded batch of probes, reusing partial overlaps and pruning by remaining length.

Grouping needs only enough links to connect each component. So when similar sets overflow a single trie, a few
representative sets are probed first as pivots. Sets that reach the same pivot form a cluster and skip that cluster's
tries, so m near-duplicates cost m probes instead of m^2. Pairs are never shuffled during grouping, since each task
emits a spanning forest. Shingles are compared by 57-bit hashes and whole sets by 128-bit hashes, so results are exact
up to hash collisions.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftleft,
    size,
    sort_array,
    struct,
    xxhash64,
)

from flatledger.llm.arrays import distinct, flatten_lists
from flatledger.llm.columns import (
    quoted_columns,
    row_key,
    unique_column_name,
    sanitized_text,
    with_struct_fields,
)
from flatledger.llm.set_trie import OrderedSet, SetTrie
from flatledger.llm.shingles import shingle_set_members, shingle_set_summary
from flatledger.operators.components import connected_components
from flatledger.operators.skew import (
    broadcast_if_small,
    first_per_key,
    join_lookup,
    join_sparse,
)
from flatledger.scratch import Measured, materialize, materialize_with_stats
from flatledger.session import full_parallelism

# A token packs a shingle's log frequency (high bits) and hash (low bits), so that tokens sort in the global order.
HASH_BITS = 57
# Fraction of the hash range that the prefilter samples, as a multiple of the fraction of a set allowed not to match.
SCREEN_MARGIN = 1.5
# Token budget per trie or probe batch. Each set counts as at least SET_TOKENS, which also bounds the number of sets.
MAX_TRIE_TOKENS = 2**20
SET_TOKENS = 2**10
PIVOTS_PER_HOME = 16

TileReporter = Callable[
    [list[OrderedSet], list[OrderedSet], int], Iterable[tuple[int, ...]]
]


class JaccardJoin:
    """Similarity self-join of `documents` (doc_id, text) that links pairs with 100 * intersection >= `percent` * union.

    Each document is represented by the shingle set of its full text. A text that is null or has no words has an empty
    set and no links. Rows with a null doc_id are excluded. Rows that share a doc_id are treated as separate documents,
    so duplicate rows are linked to each other. Other columns are ignored.
    """

    def __init__(
        self,
        documents: DataFrame,
        width: int = 5,
        percent: int = 80,
        trie_tokens: int = MAX_TRIE_TOKENS,
    ):
        if width < 1 or not 0 < percent <= 100:
            raise ValueError("width must be at least 1, and percent from 1 to 100")
        self._documents = documents
        self._percent = percent
        self._trie_tokens = trie_tokens
        texts = documents.filter(col("doc_id").isNotNull()).select(
            _row().alias("row"), sanitized_text().alias("text")
        )
        self._rows = materialize(
            with_struct_fields(texts, shingle_set_summary(width)).drop("text")
        )
        self._sets = _distinct_sets(self._rows)
        candidates = _prefilter_sets(texts, self._sets, width, percent)
        self._ordered = _order_tokens(texts, candidates, width, percent).withColumns(
            {
                "weight": greatest(size("tokens"), lit(SET_TOKENS)),
                "cluster": lit(None).cast("bigint"),
            }
        )
        self._crowded = _find_skewed_homes(self._ordered, trie_tokens)

    def groups(self, count_links: bool = False) -> DataFrame:
        """Return `doc_id`, `n_shingles`, `component_id`, optionally `n_links`, and `representative_id` per document.

        `component_id` is the smallest doc_id in the connected component, and `representative_id` is the smallest
        doc_id with an identical set. `n_links` counts the other directly linked documents, including duplicates.
        As with `pairs`, counting links is quadratic in the size of the largest group of distinct near-duplicates.
        """
        return self._labelled_rows(count_links).select(
            "row.doc_id",
            col("size").alias("n_shingles"),
            coalesce("leader", "row")["doc_id"].alias("component_id"),
            *([coalesce("n_links", lit(0)).alias("n_links")] if count_links else []),
            coalesce("first", "row")["doc_id"].alias("representative_id"),
        )

    def pairs(self) -> DataFrame:
        """Return the linked pairs of representatives: `doc_id`, the greater `other_id`, `n_shared` and `n_union`."""
        pairs_df = self._walk(
            self._all_tiles, _list_pairs, ["a", "b", "n_shared", "n_union"]
        )
        doc_id_lookup = materialize_with_stats(
            self._sets.rows.select("set_id", "first.doc_id")
        )
        for side, other_side in [("a", "b"), ("b", "a")]:
            with_doc_id = join_lookup(
                pairs_df.withColumnRenamed(side, "set_id"),
                doc_id_lookup,
                ["set_id"],
                [other_side],
            )
            pairs_df = with_doc_id.drop("set_id").withColumnRenamed("doc_id", side)
        id_cols = [
            least("a", "b").alias("doc_id"),
            greatest("a", "b").alias("other_id"),
        ]
        return pairs_df.select(*id_cols, "n_shared", "n_union")

    def one_of_each_group(self) -> DataFrame:
        """Deduplicate the documents, keeping one unchanged row with the smallest doc_id per connected component."""
        documents = self._documents
        key_col = unique_column_name(self._documents, "_row")
        linked = (
            self._labelled_rows(count_links=False)
            .dropna(subset="leader")
            .groupBy("row", "leader")
            .count()
        )
        is_leader = col("row") == col("leader")
        duplicate_keys = (
            linked.filter(~is_leader | (col("count") > 1))
            .select("row", is_leader)
            .toDF(key_col, "stays")
        )
        affected = materialize_with_stats(
            duplicate_keys, n_repeated_leaders=count_if("stays")
        )
        keyed = documents.withColumn(key_col, _row())
        unaffected = join_sparse(keyed, affected, key_col, "anti").drop(key_col)
        if not affected.metrics["n_repeated_leaders"]:
            return unaffected
        duplicate_leaders = join_sparse(
            keyed, affected.narrowed(affected.rows.filter("stays")), key_col, "semi"
        )
        packed = duplicate_leaders.select(
            key_col, struct(*quoted_columns(documents))
        ).toDF("row", "whole")
        return unaffected.union(
            first_per_key(packed, ["row"], [col("whole").cast("string")]).select(
                "whole.*"
            )
        )

    @cached_property
    def _all_tiles(self) -> DataFrame:
        return _route_to_tiles(
            self._ordered, self._crowded, self._percent, self._trie_tokens
        )

    def _forest(self, count_links: bool) -> DataFrame:
        """Return edges (`set_id`, `root`) that connect each component, including a self-loop on every root.

        Summing their `n_links` gives correct totals only if `count_links` is set.
        """
        columns = ["set_id", "root", "n_links"]
        if count_links or not self._crowded.n_rows:
            return self._walk(self._all_tiles, _spanning_forest, columns)
        clusters = self._clusters()
        sets = self._ordered.drop("cluster").join(
            broadcast_if_small(clusters), "set_id", "left"
        )
        # Shingle hashes are never negative, so a negative key gives each cluster its own `home`.
        sets = sets.withColumn("home", coalesce(-1 - col("cluster"), "home"))
        tiles = _route_to_tiles(
            sets,
            _find_skewed_homes(sets, self._trie_tokens),
            self._percent,
            self._trie_tokens,
        )
        cluster_edges = clusters.rows.select(
            explode(array("set_id", "cluster")), "cluster", lit(1)
        )
        return self._walk(tiles, _spanning_forest, columns).union(cluster_edges)

    def _clusters(self) -> Measured:
        """Map each `set_id` linked to a pivot to its `cluster`, the smallest pivot that it is known to reach."""
        tiles = _route_to_pivots(
            self._ordered, self._crowded, self._percent, self._trie_tokens
        )
        assignments = self._walk(tiles, _attach_to_pivots, ["set_id", "pivot"])
        return materialize_with_stats(
            assignments.groupBy("set_id").agg(F.min("pivot").alias("cluster"))
        )

    def _labelled_rows(self, count_links: bool) -> DataFrame:
        """Return each `row` with its `size` and, if linked, `n_links`, its set's `first` row and its component's `leader`."""
        aggregations = [
            F.sum("n_links").alias("n_links"),
            F.min("root").alias("node"),
            collect_set("root").alias("roots"),
        ]
        set_roots = materialize(
            self._forest(count_links).groupBy("set_id").agg(*aggregations)
        )
        # Only the roots of components that span multiple tiles still need to be merged.
        components = connected_components(
            set_roots.select("node", explode("roots")).toDF("a", "b").distinct()
        )
        merged = join_lookup(set_roots, components, ["node"], ["set_id"], "left")
        linked = merged.select(
            "set_id", "n_links", coalesce("component", "node").alias("component")
        )
        sets = self._sets.rows.join(
            broadcast_if_small(linked), "set_id", "left"
        ).select(
            "fingerprint",
            "first",
            coalesce("component", "set_id").alias("component"),
            (coalesce("n_links", lit(0)) + col("n_copies") - 1).alias("n_links"),
        )
        sets = sets.filter("n_links > 0")
        leaders = sets.groupBy("component").agg(F.min("first").alias("leader"))
        sets_with_leader = join_lookup(
            sets, leaders, ["component"], ["fingerprint"]
        ).drop("component")
        return join_lookup(
            self._rows, sets_with_leader, ["fingerprint"], ["row"], "left"
        )

    def _walk(
        self, tiles: DataFrame, process_tile: TileReporter, columns: list[str]
    ) -> DataFrame:
        percent = self._percent

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (
                row
                for members, probes in _read_tiles(batches)
                for row in process_tile(members, probes, percent)
            )
            while chunk := list(islice(rows, 2**16)):
                yield pa.record_batch(list(np.array(chunk, np.int64).T), columns)

        return tiles.mapInArrow(
            process_partition, ", ".join(f"{name} bigint" for name in columns)
        )


def _row() -> Column:
    return row_key(sanitized_text())


def _min_overlap(numerator: int, denominator: int) -> Column:
    """Return `size` * `numerator` / `denominator`, rounded up."""
    return expr(f"({numerator} * size + {denominator - 1}) div {denominator}")


def _join_postings(
    postings: DataFrame, shingle_table: DataFrame, key: str
) -> DataFrame:
    """Sort-merge join postings to a per-shingle table, which scales with the corpus and so is never broadcast.

    The checkpoint makes both sides read directly from a shuffle, so adaptive query execution can split partitions
    skewed by common shingles.
    """
    return postings.join(materialize(shingle_table).hint("merge"), key)


def _distinct_sets(rows: DataFrame) -> Measured:
    """Return the distinct non-empty sets: `set_id`, `fingerprint`, `size`, `n_copies` and the set's `first` row."""
    sets = rows.filter("size > 0").groupBy("fingerprint", "size")
    set_counts = sets.agg(F.min("row").alias("first"), count("*").alias("n_copies"))
    # A retried task may assign different ids. That is safe because the ids are only ever read from the checkpoint.
    return materialize_with_stats(
        set_counts.withColumn("set_id", monotonically_increasing_id()),
        n_shingles=F.sum("size"),
    )


def _prefilter_sets(
    texts: DataFrame, sets: Measured, width: int, percent: int
) -> Measured:
    """Return the candidate sets that may be linked to another set, keyed by their first `row`."""
    keyed_sets = sets.rows.select(
        col("first").alias("row"), "set_id", "size", "n_copies"
    )
    sample_fraction = SCREEN_MARGIN * (100 - percent) / 100
    if sample_fraction >= 1:
        return materialize_with_stats(keyed_sets)
    # Shorter hashes reduce shuffle size. A collision makes a shingle look shared, which can only add false positives.
    hash_bits = min(
        HASH_BITS,
        int(sample_fraction * (sets.metrics["n_shingles"] or 0)).bit_length() + 6,
    )
    sampled = with_struct_fields(
        texts,
        struct(
            shingle_set_members(width, hash_bits, sample_fraction).alias("shingles")
        ),
    ).drop("text")
    sampled_sets = sampled.join(
        broadcast_if_small(sets.narrowed(keyed_sets.select("row", "set_id"))), "row"
    )
    postings = sampled_sets.select("set_id", explode("shingles").alias("shingle"))
    shingle_counts = postings.groupBy("shingle").agg(
        F.min("set_id").alias("set_id"), count("*").alias("n")
    )
    unique_counts = (
        shingle_counts.filter("n = 1").groupBy("set_id").agg(count("*").alias("n_own"))
    )
    max_overlap = col("size") - coalesce("n_own", lit(0))
    return materialize_with_stats(
        keyed_sets.join(unique_counts, "set_id", "left")
        .filter(max_overlap >= _min_overlap(percent, 100))
        .drop("n_own")
    )


def _order_tokens(
    texts: DataFrame, candidates: Measured, width: int, percent: int
) -> DataFrame:
    """Return the `OrderedSet` fields and the `home` partition key of each set with enough shared shingles."""
    candidate_texts = texts.join(broadcast_if_small(candidates), "row").select(
        "set_id", "text"
    )
    deduplicated = first_per_key(candidate_texts, ["set_id"], [lit(0)])
    set_shingles = materialize(
        deduplicated.select(
            "set_id",
            array_distinct(shingle_set_members(width, HASH_BITS)).alias("shingles"),
        )
    )
    postings = set_shingles.select("set_id", explode("shingles").alias("shingle"))

    log_frequency = floor(log2("count"))
    shared_shingles = (
        postings.groupBy("shingle")
        .count()
        .filter("count > 1")
        .select("shingle", log_frequency.alias("level"))
    )
    shared_postings = _join_postings(postings, shared_shingles, "shingle")
    token = shiftleft("level", HASH_BITS) + col("shingle")
    # Similar sets usually have the same minimum hash. When they do not, a probe has to visit one extra trie.
    ordered = shared_postings.groupBy("set_id").agg(
        sort_array(collect_list(token)).alias("tokens"), F.min("shingle").alias("home")
    )
    sets = ordered.join(broadcast_if_small(candidates), "set_id").drop("row")
    return materialize(sets.filter(size("tokens") >= _min_overlap(percent, 100)))


def _prefix_tokens(min_overlap: Column) -> Column:
    """Explode a set's prefix into `token` rows. Any set that overlaps it by `min_overlap` must contain one of them."""
    prefix_length = greatest(size("tokens") - min_overlap + 1, lit(0)).cast("int")
    return explode(F.slice("tokens", 1, prefix_length)).alias("token")


def _n_partitions(trie_tokens: int) -> Column:
    return ceil(F.sum("weight") / trie_tokens)


def _hash_partition(n_partitions: Column, seed: int) -> Column:
    return pmod(xxhash64("set_id", lit(seed)), n_partitions)


def _find_skewed_homes(sets: DataFrame, trie_tokens: int) -> Measured:
    return materialize_with_stats(
        sets.groupBy("home")
        .agg(_n_partitions(trie_tokens).alias("n_tries"))
        .filter("n_tries > 1")
    )


def _route_to_tiles(
    sets: DataFrame, skewed_homes: Measured, percent: int, trie_tokens: int
) -> DataFrame:
    """Build tiles that co-locate every pair of similar sets, except pairs within the same cluster."""
    with_trie_counts = join_lookup(sets, skewed_homes, ["home"], ["set_id"], "left")
    members = with_trie_counts.withColumn(
        "trie", xxhash64("home", _hash_partition(col("n_tries"), 0))
    )

    # A member is the smaller set in each of its pairs, so it needs proportionally more overlap and a shorter prefix.
    member_prefixes = members.select(
        "*", _prefix_tokens(_min_overlap(2 * percent, 100 + percent))
    )
    # A cluster's tries share one index entry, so the cluster's own sets can skip them all in one step.
    prefix_index = member_prefixes.groupBy(
        "token", coalesce("cluster", "trie").alias("owner")
    ).agg(
        F.min("size").alias("least"),
        F.max("size").alias("most"),
        collect_set("trie").alias("tries"),
    )
    probe_prefixes = sets.select(
        "set_id",
        "size",
        "weight",
        "cluster",
        _prefix_tokens(_min_overlap(percent, 100)),
    )
    matches = _join_postings(probe_prefixes, prefix_index, "token").filter(
        f"least <= size and 100 * most >= {percent} * size"
    )
    probe_routes = matches.filter("not cluster <=> owner").withColumn(
        "trie", explode("tries")
    )
    return _build_tiles(members, sets, probe_routes, trie_tokens)


def _route_to_pivots(
    sets: DataFrame, skewed_homes: Measured, percent: int, trie_tokens: int
) -> DataFrame:
    """Build tiles that match all sets against the pivots of skewed homes (the sets with the fewest rare shingles)."""
    skewed_sets = join_lookup(sets, skewed_homes, ["home"], ["set_id"], "semi")
    bucketed = skewed_sets.withColumns(
        {"trie": col("home"), "lot": _hash_partition(lit(PIVOTS_PER_HOME), 2)}
    )
    pivot_order = [col("size") - size("tokens"), col("tokens")[0].desc(), "set_id"]
    pivots = materialize(first_per_key(bucketed, ["trie", "lot"], pivot_order))
    token = _prefix_tokens(_min_overlap(percent, 100))
    prefix_index = pivots.select("trie", token).distinct()
    probe_routes = join_lookup(
        sets.select("set_id", "weight", token), prefix_index, ["token"], ["set_id"]
    )
    return _build_tiles(pivots, sets, probe_routes, trie_tokens)


def _build_tiles(
    members: DataFrame, sets: DataFrame, probe_routes: DataFrame, trie_tokens: int
) -> DataFrame:
    """Build tiles keyed by (`trie`, `turn`), each holding one trie's members and one batch of the probes routed to it."""
    probe_routes = materialize(
        probe_routes.select("set_id", "trie", "weight").distinct()
    )
    batch_counts = materialize_with_stats(
        probe_routes.groupBy("trie").agg(_n_partitions(trie_tokens).alias("n_turns"))
    )
    routes_with_counts = join_lookup(probe_routes, batch_counts, ["trie"], ["set_id"])
    probes = sets.join(
        routes_with_counts.select(
            "set_id", "trie", _hash_partition(col("n_turns"), 1).alias("turn")
        ),
        "set_id",
    )
    batch_ids = explode(sequence(lit(0), col("n_turns") - 1))
    replicated_members = join_lookup(
        members, batch_counts, ["trie"], ["set_id"]
    ).withColumn("turn", batch_ids)
    sides = [
        side.select(
            "trie", "turn", lit(is_probe).alias("is_probe"), *OrderedSet._fields
        )
        for side, is_probe in [(replicated_members, False), (probes, True)]
    ]
    tiles = (
        sides[0]
        .union(sides[1])
        .repartition(full_parallelism(sets.sparkSession), "trie", "turn")
    )
    return tiles.sortWithinPartitions("trie", "turn", "set_id")


def _read_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list[OrderedSet], list[OrderedSet]]]:
    """Yield the members and the probes of each tile in a sorted partition."""

    def iter_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        values, offsets = flatten_lists(batch["tokens"])
        return zip(
            *(column.to_pylist() for column in batch.columns[:-1]),
            np.split(values, offsets[1:-1]),
        )

    for _, tile in groupby(
        (row for batch in batches for row in iter_rows(batch)), key=lambda row: row[:2]
    ):
        sides = ([], [])
        for _, _, is_probe, *fields in tile:
            sides[is_probe].append(OrderedSet(*fields))
        yield sides


def _list_pairs(
    members: list[OrderedSet], probes: list[OrderedSet], percent: int
) -> Iterator[tuple[int, ...]]:
    for member, probe_indices, overlaps in SetTrie(members).links(probes, percent):
        for probe_index, overlap in zip(probe_indices.tolist(), overlaps.tolist()):
            yield member.set_id, probes[
                probe_index
            ].set_id, overlap, member.size + probes[probe_index].size - overlap


def _attach_to_pivots(
    pivots: list[OrderedSet], probes: list[OrderedSet], percent: int
) -> Iterator[tuple[int, ...]]:
    """Pair each probe that is linked to a pivot with the first pivot reachable through the tile's links."""
    pivot_index_by_id = {pivot.set_id: i for i, pivot in enumerate(pivots)}
    adjacency = np.zeros((len(pivots), len(probes)), bool)
    for pivot, probe_indices, _ in SetTrie(pivots).links(
        probes, percent, each_once=False
    ):
        adjacency[pivot_index_by_id[pivot.set_id], probe_indices] = True
    first_reachable = (
        np.linalg.matrix_power(adjacency @ adjacency.T, len(pivots)) @ adjacency
    ).argmax(axis=0)
    return (
        (probes[i].set_id, pivots[first_reachable[i]].set_id)
        for i in np.flatnonzero(adjacency.any(axis=0))
    )


def _spanning_forest(
    members: list[OrderedSet], probes: list[OrderedSet], percent: int
) -> Iterator[tuple[int, ...]]:
    """Return each linked set in a tile with its root (smallest set id reachable there) and its linked document count."""
    set_ids = distinct(
        np.array([ordered_set.set_id for ordered_set in members + probes])
    )
    probe_nodes = np.searchsorted(set_ids, [probe.set_id for probe in probes])
    probe_copy_counts = np.array([probe.n_copies for probe in probes])
    roots = np.arange(len(set_ids))
    n_links = np.zeros(len(set_ids), np.int64)
    for member, probe_indices, _ in SetTrie(members).links(probes, percent):
        member_node = np.searchsorted(set_ids, member.set_id)
        neighbors = probe_nodes[probe_indices]
        n_links[member_node] += probe_copy_counts[probe_indices].sum()
        n_links[neighbors] += member.n_copies
        merge_mask = np.zeros(len(set_ids), bool)
        merge_mask[roots[member_node]] = merge_mask[roots[neighbors]] = True
        roots[merge_mask[roots]] = merge_mask.argmax()
    has_links = n_links > 0
    return zip(
        set_ids[has_links].tolist(),
        set_ids[roots[has_links]].tolist(),
        n_links[has_links].tolist(),
    )
