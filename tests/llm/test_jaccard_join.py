import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flatledger.llm.jaccard_join import JaccardJoin
from flatledger.llm.queries import near_duplicate_groups
from flatledger.llm.set_trie import OrderedSet, SetTrie
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, words_of


def brute_force(
    rows: list[tuple], width: int, percent: int
) -> tuple[list[tuple], list[tuple]]:
    """Return the near-duplicate groups and the similar pairs of representatives, using an all-pairs comparison."""
    rows = sorted(
        (doc_id, words_of((text or "").encode().lower().decode()))
        for doc_id, text in rows
    )
    sets = [
        frozenset(
            tuple(w[i : i + width]) for i in range(max(len(w) - width + 1, bool(w)))
        )
        for _, w in rows
    ]
    representatives = [
        sets.index(shingles) if shingles else row for row, shingles in enumerate(sets)
    ]
    neighbours, pairs = defaultdict(set), []
    for a, b in combinations(range(len(rows)), 2):
        shared = len(sets[a] & sets[b])
        union = len(sets[a]) + len(sets[b]) - shared
        if shared and 100 * shared >= percent * union:
            neighbours[a].add(b)
            neighbours[b].add(a)
            pairs += [(rows[a][0], rows[b][0], shared, union)] * (
                representatives[a] == a and representatives[b] == b
            )
    component_ids = {}
    for row in range(len(rows)):
        stack = [row]
        while stack:
            if (current := stack.pop()) not in component_ids:
                component_ids[current] = rows[row][0]
                stack += neighbours[current]
    groups = [
        (
            rows[n][0],
            len(sets[n]),
            component_ids[n],
            len(neighbours[n]),
            rows[representatives[n]][0],
        )
        for n in range(len(rows))
    ]
    return sorted(groups), sorted(pairs)


def without_counts(groups: list[tuple]) -> list[tuple]:
    return [(*group[:3], group[4]) for group in groups]


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [f"new{seed}"] * rng.randint(0, 1)
    return " ".join(words)


def near_duplicate_corpus() -> list[tuple]:
    """Build near duplicates around the threshold, a transitive chain, a shared passage, a hot key and edge cases."""
    long_words = random_text(1, 400).split()
    texts = [
        apply_random_edits(random_text(seed % 4, 120), seed, seed % 5)
        for seed in range(80)
    ]
    texts += [" ".join(long_words[start : start + 100]) for start in range(150, 250, 5)]
    texts += [f"{random_text(50, 80)} {random_text(100 + n, 2 * n)}" for n in range(20)]
    texts += [random_text(60, 50)] * 40 + ["ONE", "one two", "One  two", "É", "é"]
    texts += [random_text(9, 30_000), f"{random_text(9, 29_000)} x"]
    ids = random.Random(0).sample(range(-50, 500), len(texts) + len(EDGE_CASE_TEXTS))
    return list(zip(ids, texts + EDGE_CASE_TEXTS))


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 9), min_size=1), st.integers(0, 2)), min_size=1
    ),
    st.integers(1, 100),
)
def test_trie_finds_each_similar_pair_once(specs, percent):
    sets = [
        OrderedSet(n, len(tokens) + n_unique, 1, np.array(sorted(tokens)) * 999)
        for n, (tokens, n_unique) in enumerate(specs)
    ]
    links = SetTrie(sets).links(sets, percent)
    actual = [
        (*sorted([probe.set_id, n]), shared)
        for probe, *matches in links
        for n, shared in zip(*matches)
    ]
    overlaps = [
        (a, b, len(specs[a][0] & specs[b][0]))
        for a, b in combinations(range(len(sets)), 2)
    ]
    expected = [
        (a, b, n)
        for a, b, n in overlaps
        if 100 * n >= percent * (sets[a].size + sets[b].size - n)
    ]
    assert sorted(actual) == expected


@pytest.mark.parametrize("width, percent", [(4, 85), (1, 30)])
def test_join_matches_brute_force_with_small_tries(spark, width, percent):
    rows = near_duplicate_corpus()
    rows += [rows[0], (rows[1][0], random_text(77, 30))]
    df = documents(spark, [*rows, (None, rows[2][1])]).selectExpr(
        "*", "1 as size", "2 as row", "3 as set_id"
    )
    join = JaccardJoin(df, width, percent, trie_tokens=8000)
    groups, pairs = brute_force(rows, width, percent)
    assert (
        sorted(join.groups(count_links=True).collect()) == groups
        and sorted(join.pairs().collect()) == pairs
    )
    assert sorted(join.groups().collect()) == without_counts(groups)


def test_replication_factor_is_bounded_for_large_near_duplicate_group(
    spark, monkeypatch
):
    original_walk = JaccardJoin._walk
    routed_counts = []

    def counting_walk(self, tiles, *args):
        routed_counts.append(tiles.count())
        return original_walk(self, tiles, *args)

    monkeypatch.setattr(JaccardJoin, "_walk", counting_walk)
    near_duplicates = documents(
        spark, [(n, apply_random_edits(random_text(1, 300), n, 1)) for n in range(3000)]
    )
    groups = JaccardJoin(near_duplicates, 4, 85, trie_tokens=64 * 1024).groups()
    assert (
        groups.groupBy("component_id").count().collect() == [(0, 3000)]
        and sum(routed_counts) < 2 * 3000
    )


def test_threshold_is_inclusive(spark):
    texts = [
        " ".join(f"{prefix}{n}" for n in range(size))
        for prefix, size in [("a", 20), ("a", 17), ("b", 20), ("b", 16)]
    ]
    assert JaccardJoin(documents(spark, enumerate(texts)), 1, 85).pairs().collect() == [
        (0, 1, 17, 20)
    ]


def test_keeps_one_document_per_group_without_broadcast(spark, split_everything):
    rows = near_duplicate_corpus()
    component_ids = {
        component_id for _, _, component_id, *_ in brute_force(rows, 5, 80)[0]
    }
    duplicates = [row for row in rows[:80] if row[0] in component_ids]
    df = documents(spark, [*rows, *duplicates, (None, rows[0][1])])
    df = df.selectExpr("*", "1 as _row", "2 as stays", "3 as _rank")
    expected = [
        (*row, 1, 2, 3)
        for row in [*rows, (None, rows[0][1])]
        if row[0] in {*component_ids, None}
    ]
    deduped_df = JaccardJoin(df).one_of_each_group()
    assert deduped_df.columns == df.columns and Counter(
        deduped_df.collect()
    ) == Counter(expected)


def test_empty_input(spark):
    assert JaccardJoin(documents(spark, [])).groups().collect() == []


def test_sample_data_matches_brute_force(spark, sample):
    table = pq.read_table(f"{sample}/documents.parquet").to_pydict()
    expected, _ = brute_force(list(zip(table["doc_id"], table["text"])), 4, 85)
    assert sorted(near_duplicate_groups(spark, sample).collect()) == without_counts(
        expected
    )
