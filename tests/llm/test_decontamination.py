"""Test the containment join against a brute-force comparison of every window with every passage."""

import random
from collections import Counter

import duckdb
import pytest
from pyspark.sql.functions import lit

from flatledger.llm.decontamination import BenchmarkOverlap, MatchConfig
from flatledger.llm.queries import BENCHMARK_LEAKS_SQL, benchmark_leaks
from tests.llm.corpus import EDGE_CASE_TEXTS, bare_words_of, documents, random_text


def runs(words, max_width):
    width = min(max_width or len(words), len(words))
    return [tuple(words[i : i + width]) for i in range(len(words) - width + 1) if words]


def brute_force(rows, items, config):
    """Return (containment, verbatim) for each match, keyed by (doc_id, text, item_id, start, end)."""
    passages = {
        (item_id, ngram)
        for item_id, text in items
        for ngram in runs(bare_words_of(text), config.passage_words)
    }
    matches = {}
    for item_id, passage in passages:
        width = min(config.shingle_words, len(passage))
        shingles = set(runs(passage, width))
        for doc_id, text in rows:
            for start, window in enumerate(runs(bare_words_of(text), len(passage))):
                n_shared = len(shingles.intersection(runs(window, width)))
                if 100 * n_shared >= config.percent * len(shingles) and (
                    window == passage or not config.verbatim
                ):
                    key = doc_id, text, item_id, start, start + len(window)
                    matches[key] = max(
                        matches.get(key, (0, False)),
                        (n_shared / len(shingles), window == passage),
                    )
    return matches


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


def contaminated_corpus():
    """Build heavily overlapping texts from a four-word vocabulary, plus exact, edited and truncated item copies."""
    rng = random.Random(4)

    def small_vocab_text(n_words):
        return " ".join(rng.choices(["a", "B,", "c", "é"], k=n_words))

    long_words = random_text(1, 40).split()
    short_text = random_text(2, 14)
    items = [
        *enumerate(
            [
                " ".join(long_words),
                short_text,
                short_text.upper(),
                None,
                " ?! ",
                "Lone",
                "two words",
                "a " * 12,
            ]
        )
    ]
    items += [
        (None, random_text(3, 12)),
        (1, random_text(4, 11)),
        *((10 + n, small_vocab_text(n)) for n in range(4, 14)),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(small_vocab_text(n) for n in range(3, 60, 4)),
        f"{random_text(5, 30)} {' -- '.join(long_words[5:25])}\n{random_text(6, 9)} {short_text}. {short_text}",
        " ".join([*long_words[:18], "inserted", *long_words[18:30], *long_words[31:]]),
        " ".join(long_words[:9]),
        " ".join(long_words[3:38]),
        " ".join([*long_words[:6], "gap", *long_words[2:12]]),
        f"alone LONE two-words {random_text(3, 12)} {random_text(4, 11)}",
        "a " * 300,
    ]
    rows = [*enumerate(texts)]
    return [*rows, rows[-2], (None, short_text), (3, short_text)], items


@pytest.mark.parametrize(
    "matching",
    [
        MatchConfig(),
        MatchConfig(None, 3, 70, verbatim=False),
        MatchConfig(6, 1, 100, verbatim=False),
    ],
    ids=["verbatim", "whole items", "bags of words"],
)
def test_matches_equal_brute_force(spark, matching):
    rows, items = contaminated_corpus()
    expected = brute_force(rows, items, matching)
    overlap = BenchmarkOverlap(
        documents(spark, rows), make_benchmark_df(spark, items), matching
    )
    matches = Counter(
        (doc_id, *location, *scores)
        for (doc_id, _, *location), scores in expected.items()
    )
    assert Counter(map(tuple, overlap.matches().collect())) == matches

    def expected_summary(row):
        doc_matches = [key[2:] for key in expected if key[:2] == row]
        positions = frozenset(
            i for _, start, end in doc_matches for i in range(start, end)
        )
        return (
            row[0],
            len(bare_words_of(row[1])),
            len(positions),
            positions,
            tuple(sorted({key[0] for key in doc_matches} - {None})),
        )

    def actual_summary(row):
        assert all(
            before.end < after.start for before, after in zip(row.spans, row.spans[1:])
        )
        return (
            *row[:3],
            frozenset(i for span in row.spans for i in range(*span)),
            tuple(row["items"]),
        )

    assert Counter(map(actual_summary, overlap.per_document().collect())) == Counter(
        map(expected_summary, rows)
    )


def test_saturated_prefilter_and_hot_keys_do_not_change_matches(
    spark, split_everything
):
    rows, items = contaminated_corpus()
    actual = (
        BenchmarkOverlap(
            documents(spark, rows), make_benchmark_df(spark, items), most_cells=1
        )
        .matches()
        .collect()
    )
    assert Counter(row[:4] for row in actual) == Counter(
        (k[0], *k[2:]) for k in brute_force(rows, items, MatchConfig())
    )


def test_common_phrase_generates_no_candidates(spark):
    phrase = "which of the following statements is true"
    ending = "about rare earths"
    rows = [
        (n, f"{random_text(n, 20)} {phrase} {ending if n == 7 else random_text(-n, 3)}")
        for n in range(100)
    ]
    # This document contains the rarest shingle, but too few of the more frequent ones.
    rows.append((100, f"{random_text(0, 20)} is true {ending}"))
    overlap = BenchmarkOverlap(
        documents(spark, rows), make_benchmark_df(spark, [(1, f"{phrase} {ending}")])
    )
    assert overlap.n_candidates() == 1 and [
        row[:4] for row in overlap.matches().collect()
    ] == [(7, 1, 20, 30)]


def test_drops_long_document_with_trailing_leak_and_preserves_colliding_columns(
    spark, either_join
):
    item = random_text(1, 3000)
    rows = [
        (1, f"{random_text(2, 400_000)} {item[-200:]}"),
        (2, random_text(3, 50)),
        (2, random_text(3, 50)),
        (None, None),
    ]
    input_df = documents(spark, rows).withColumns(
        dict.fromkeys(["n_words", "hits", "row", "_row"], lit("own"))
    )
    clean_df = BenchmarkOverlap(
        input_df, make_benchmark_df(spark, [(1, item)]).withColumn("words", lit(1))
    ).clean_documents()
    assert Counter(clean_df.collect()) == Counter(
        input_df.filter("not doc_id <=> 1").collect()
    )


def test_empty_tables(spark):
    docs = documents(spark, [(1, "a b c")])
    benchmark = make_benchmark_df(spark, [(1, "a b")])
    assert [
        tuple(row)
        for row in BenchmarkOverlap(docs, benchmark.limit(0)).per_document().collect()
    ] == [(1, 3, 0, [], [])]
    assert BenchmarkOverlap(docs.limit(0), benchmark).per_document().count() == 0


def test_sample_data_matches_duckdb(spark, sample):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{sample}/{table}.parquet").create_view(table)
        expected = connection.sql(BENCHMARK_LEAKS_SQL).fetchall()
    assert any(row[-1] for row in expected)
    assert sorted(benchmark_leaks(spark, sample).collect()) == sorted(expected)
