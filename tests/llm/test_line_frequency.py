import re
from collections import Counter, defaultdict
from functools import cache

import pyarrow.parquet as pq
import regex

from flatledger.llm.line_frequency import (
    LineThresholds,
    apply_line_rules,
    remove_boilerplate,
)
from flatledger.llm.queries import line_rule_verdicts
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, words_of

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"


def reference_metrics(text: str) -> dict:
    words = words_of(text)
    lines = [line for line in text.split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            start + k
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for k in range(8)
        }
    )
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeated,
        "base_failed": len(words) < 20 or 100 * n_repeated > 30 * len(words),
    }


def reference_verdicts(
    rows, thresholds: LineThresholds = LineThresholds()
) -> list[dict]:
    def normalize(line: str) -> str:
        return regex.sub(
            r"[^\p{L}\p{M}\p{N}]+", " ", re.sub("[0-9]+", "0", line.lower())
        ).strip(" ")

    texts_by_line = defaultdict(set)
    texts_by_host = defaultdict(set)
    for _, text, host in rows:
        for line in filter(words_of, (text or "").split("\n")):
            texts_by_line[host, normalize(line)].add(text)
            texts_by_host[host].add(text)

    def is_rare(line: str, host: str) -> bool:
        n = len(texts_by_line[host, normalize(line)]) if words_of(line) else 0
        is_dominant = (
            n >= thresholds.min_documents
            and 100 * n > thresholds.max_host_percent * len(texts_by_host[host])
        )
        return n <= thresholds.max_documents and not is_dominant

    @cache
    def is_near_duplicate(text: str, host: str) -> bool:
        n_frequent = sum(
            len(words_of(line)) for line in text.split("\n") if not is_rare(line, host)
        )
        return 100 * n_frequent > thresholds.copy_percent * len(words_of(text))

    @cache
    def find_canonical_text(line: str, host: str) -> str | None:
        duplicates = {
            text for text in texts_by_line[host, line] if is_near_duplicate(text, host)
        }
        candidates = [
            (doc_id is None, doc_id, text)
            for doc_id, text, doc_host in rows
            if doc_host == host and text in duplicates
        ]
        return (
            min(candidates)[2]
            if duplicates and len(texts_by_line[host, line] - duplicates) <= 1
            else None
        )

    verdicts = []
    for doc_id, text, host in rows:
        metrics, lines = reference_metrics(text or ""), (text or "").split("\n")
        clean_lines = [
            line
            for line in lines
            if is_rare(line, host) or find_canonical_text(normalize(line), host) == text
        ]
        n_left = len(words_of("\n".join(clean_lines)))
        is_kept = (
            not metrics["base_failed"]
            and n_left >= 20
            and 100 * n_left >= thresholds.min_percent_left * metrics["n_words"]
        )
        outcome = {
            "kept": is_kept,
            "n_removed_lines": len(lines) - len(clean_lines),
            "n_words_left": n_left,
        }
        verdicts.append(
            {
                "doc_id": doc_id,
                **metrics,
                **outcome,
                "clean_text": "\n".join(clean_lines),
            }
        )
    return verdicts


def boilerplate_corpus() -> list[tuple]:
    texts = [
        f"{random_text(n, 40)}\n\nPage {n * 7} of {n}!{'  ' * n}\n{'HOME' if n % 2 else 'home'}"
        for n in range(12)
    ]
    banner = random_text(99, 150)
    texts += [f"{banner}\n{random_text(n, 8 * n)}" for n in range(9)]
    texts += [random_text(50, 60)] * 20 + [
        f"{random_text(60 + n, 30)}\nsix of us" for n in range(6)
    ]
    texts += [
        "a " * 9,
        "a " * 8,
        f"{random_text(3, 9)} # {random_text(3, 8)} <*> {random_text(4, 38)}",
        "x y\nx y\n \n \nx y ",
    ]
    rows = [
        (n, text, "big")
        for n, text in enumerate(
            [*texts, *EDGE_CASE_TEXTS, random_text(7, 60_000), "la la\n" * 30_000]
        )
    ]
    rows += [
        (100 + n, f"small menu\n{random_text(n, 30)}\nhome", None) for n in range(4)
    ]
    return [
        *rows,
        rows[0],
        (0, f"home\n{random_text(70, 30)}", "other"),
        (None, f"{random_text(71, 30)}\nHome", "big"),
    ]


def test_verdicts_match_brute_force_with_hot_keys_split(spark, split_everything):
    rows = boilerplate_corpus()
    df = spark.createDataFrame(rows, DOCUMENT_SCHEMA).selectExpr(
        "*", "'mine' as kept", "0 as N_WORDS", "7 as _document"
    )
    expected = reference_verdicts(rows)
    actual = apply_line_rules(df).where("_document = 7").select(*expected[0]).collect()
    assert Counter(map(tuple, actual)) == Counter(
        tuple(verdict.values()) for verdict in expected
    )
    assert expected[1]["clean_text"] == random_text(1, 40) + "\n"
    assert [verdict["kept"] for verdict in expected[12:41]] == [True] + [False] * 6 + [
        True
    ] * 22


def test_remove_boilerplate_preserves_input_columns(spark, either_join):
    rows = boilerplate_corpus()[:41]
    extra_columns = [
        "length(text) as n_chars",
        "'mine' as kept",
        "1 as clean_text",
        "2 as `odd.name`",
        "3 as host",
    ]
    df = spark.createDataFrame(rows, DOCUMENT_SCHEMA).selectExpr("*", *extra_columns)
    clean_df = remove_boilerplate(df)
    texts = {
        verdict["doc_id"]: verdict["clean_text"]
        for verdict in reference_verdicts(rows)
        if verdict["kept"]
    }
    assert clean_df.dtypes == df.dtypes
    assert sorted(clean_df.collect()) == [
        (n, text, "big", len(text), "mine", 1, 2, 3) for n, text in texts.items()
    ]


def test_keeps_one_near_duplicate_intact_and_removes_shared_footer(spark):
    def make_article(seed: int, edit: int) -> str:
        return "\n".join(
            random_text(seed + n, 20) + f" {random_text(edit, 2)}" * (n == edit % 20)
            for n in range(20)
        )

    texts = [make_article(100, 0) + " " * n for n in range(7)] + [
        make_article(200, n) for n in range(700)
    ]
    texts += [random_text(n, 100) for n in range(2)]
    df = spark.createDataFrame(
        [(n, f"{text}\nAll rights kept", "a") for n, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )
    assert dict(remove_boilerplate(df).drop("source").collect()) == {
        n: texts[n] for n in (0, 7, 707, 708)
    }


def test_texts_are_shuffled_before_metrics_are_computed(
    spark, split_everything, capsys
):
    apply_line_rules(
        spark.createDataFrame(boilerplate_corpus()[:12], DOCUMENT_SCHEMA)
    ).explain()
    plan_nodes = re.findall(
        r"- (Generate|BroadcastHashJoin|SortMergeJoin) ", capsys.readouterr().out
    )
    assert plan_nodes == ["SortMergeJoin", *["Generate", "BroadcastHashJoin"] * 2]


def test_empty_input(spark):
    assert apply_line_rules(spark.createDataFrame([], DOCUMENT_SCHEMA)).collect() == []


def test_sample_data_matches_reference_without_python_udfs(spark, sample, capsys):
    table = pq.read_table(f"{sample}/documents.parquet").sort_by("doc_id").to_pydict()
    expected = reference_verdicts(
        list(zip(table["doc_id"], table["text"], table["source"]))
    )
    verdicts = line_rule_verdicts(spark, sample)
    assert sorted(verdicts.collect()) == [
        tuple(verdict.values())[:-1] for verdict in expected
    ]
    verdicts.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)
