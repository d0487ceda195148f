"""All credentials in this file are synthetic test data."""

import hashlib
import re

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from flatledger.llm.trigrams import TrigramIndex, required_trigrams
from tests.llm.corpus import documents, random_text

REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]
EDGE_CASE_TEXTS = [
    '😀é PassWord" : "abcdefghijkl" apikey=short API_KEY=0123456789abcdef0',
    'token=token = "mnopqrstuvwx" secret=elevenchars',
    "ſecret=mnopqrstuvwxyz toKen=mnopqrstuvwxyz token\t=mnopqrstuvwxyz",
    f"AKIA{'X' * 13} AKIAAKIA{'7' * 16} akia{'X' * 20}",
    f"{'a' * 15}G{'b' * 16} {'F' * 30}",
    f"{random_text(0, 400_000)} passwd:{'z' * 12}",
    "pass",
    "word=mnopqrstuvwxyz",
]

regex_atoms = st.sampled_from(
    [
        "a",
        "B",
        "ab",
        "abc",
        "é",
        "[ab]",
        "[^a]",
        "[a-c]",
        ".",
        r"\b",
        "(?=a)",
        "(?!b)",
        "(?i:bc)",
    ]
)
regex_patterns = st.recursive(
    regex_atoms,
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=4).map("".join),
        st.lists(inner, min_size=2, max_size=3).map(
            lambda parts: f"({'|'.join(parts)})"
        ),
        st.tuples(
            inner, st.sampled_from(["?", "*", "+", "{2}", "{4}", "{0,2}", "+?"])
        ).map("(?:%s)%s".__mod__),
    ),
    max_leaves=7,
)


def expected_scan_row(doc_id: int, text: str | None) -> tuple:
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    counts = [sum(span[1] == rule_index for span in spans) for rule_index in range(3)]
    serialized_spans = ",".join(span[2] for span in spans)
    return (
        doc_id,
        *counts,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


@settings(deadline=None, max_examples=400)
@given(
    regex_patterns,
    st.lists(
        st.lists(
            st.sampled_from(["a", "B", "ab", "abc", "é", "C", " "]), max_size=6
        ).map("".join)
    ),
)
def test_trigram_index_has_no_false_negatives(pattern, texts):
    query = required_trigrams(pattern)
    candidates = (
        TrigramIndex(pa.array(texts, pa.string()), query.trigrams())
        .candidates(query)
        .tolist()
    )
    assert {
        row for row, text in enumerate(texts) if re.search(pattern, text, re.ASCII)
    } <= set(candidates)
