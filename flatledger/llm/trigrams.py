"""Trigram prefiltering: find the texts that could match a regular expression.

A regular expression implies a Boolean query over trigrams (Cox, "Regular Expression Matching with a Trigram
Index", 2012). Trigrams are three UTF-8 bytes with ASCII letters lowercased, so one index serves both case-sensitive
and case-insensitive rules.
"""

import re
from functools import reduce
from re import _parser as syntax
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flatledger.llm.arrays import distinct, flatten_bytes

# Subpatterns that can match more strings than this are not enumerated. This only adds false-positive candidates.
MAX_EXACT_STRINGS = 16


class Query(NamedTuple):
    """An AND (if `needs_all`) or OR over `parts`, each of which is a trigram or a nested query."""

    needs_all: bool
    parts: frozenset

    def trigrams(self) -> set[bytes]:
        return set().union(
            *(
                {part} if isinstance(part, bytes) else part.trigrams()
                for part in self.parts
            )
        )


MATCH_ALL = Query(True, frozenset())


def required_trigrams(pattern: str) -> Query:
    """Return a query that every matching text satisfies, or `MATCH_ALL` if no trigram is required."""
    return _as_query(_analyze_sequence(syntax.parse(pattern, re.ASCII)))


class TrigramIndex:
    """An inverted index from each of `trigrams` to the sorted row numbers of the texts that contain it."""

    def __init__(self, texts: pa.Array, trigrams: set[bytes]):
        self._n_texts = len(texts)
        data, offsets = flatten_bytes(pc.ascii_lower(texts))
        is_indexed_prefix = np.zeros(2**16, bool)
        is_indexed_prefix[[int.from_bytes(trigram[:2]) for trigram in trigrams]] = True
        prefixes = data[:-2].astype(np.uint16) << 8 | data[1:-1]
        positions = np.flatnonzero(is_indexed_prefix[prefixes])
        rows = np.searchsorted(offsets, positions, side="right") - 1
        codes = prefixes[positions].astype(np.int64) << 8 | data[positions + 2]
        self._entries = distinct(
            (codes << 32 | rows)[positions + 3 <= offsets[rows + 1]]
        )

    def postings(self, trigram: bytes) -> np.ndarray:
        base_key = int.from_bytes(trigram) << 32
        start, end = np.searchsorted(self._entries, [base_key, base_key + 2**32])
        return self._entries[start:end] - base_key

    def candidates(self, query: Query) -> np.ndarray:
        """Return the rows that satisfy `query`. Posting lists are intersected shortest first."""
        if query == MATCH_ALL:
            return np.arange(self._n_texts)
        posting_lists = [
            self.postings(part) if isinstance(part, bytes) else self.candidates(part)
            for part in query.parts
        ]
        if query.needs_all:
            return reduce(
                lambda left, right: np.intersect1d(left, right, assume_unique=True),
                sorted(posting_lists, key=len),
            )
        return distinct(np.concatenate(posting_lists))


def _analyze_sequence(items: syntax.SubPattern) -> set[bytes] | Query:
    """Return the exact strings a sequence can match if there are few, else a query that any match satisfies."""
    required, exact_strings = [], {b""}
    for result in (_analyze_item(*item) for item in items):
        if (
            isinstance(result, set)
            and len(exact_strings) * len(result) <= MAX_EXACT_STRINGS
        ):
            exact_strings = {left + right for left in exact_strings for right in result}
        elif isinstance(result, set):
            required, exact_strings = [*required, exact_strings], result
        else:
            required, exact_strings = [*required, exact_strings, result], {b""}
    return (
        _combine_queries(True, [*required, exact_strings])
        if required
        else exact_strings
    )


def _analyze_item(opcode: int, value) -> set[bytes] | Query:
    if opcode is syntax.LITERAL:
        return {chr(value).encode("utf-8", "replace").lower()}
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {b""}
    if opcode is syntax.IN:
        return _analyze_alternatives([_analyze_item(*member) for member in value])
    if opcode is syntax.BRANCH:
        return _analyze_alternatives([_analyze_sequence(branch) for branch in value[1]])
    # A group that enables Unicode matching may case-fold letters that the index treats as distinct.
    if opcode is syntax.SUBPATTERN and not value[1] & re.UNICODE:
        return _analyze_sequence(value[-1])
    if opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
        min_repeats, max_repeats, body = value
        if min_repeats:
            return _as_query(_analyze_sequence(list(body) * min(min_repeats, 3)))
        if max_repeats == 1:
            return _analyze_alternatives([{b""}, _analyze_sequence(body)])
    return MATCH_ALL


def _analyze_alternatives(options: list[set[bytes] | Query]) -> set[bytes] | Query:
    if (
        all(isinstance(option, set) for option in options)
        and sum(map(len, options)) <= MAX_EXACT_STRINGS
    ):
        return set().union(*options)
    return _combine_queries(False, options)


def _as_query(found: set[bytes] | Query) -> Query:
    if not isinstance(found, set):
        return found
    return _combine_queries(
        False,
        [
            Query(True, frozenset(text[i : i + 3] for i in range(len(text) - 2)))
            for text in found
        ],
    )


def _combine_queries(needs_all: bool, parts: list[set[bytes] | Query]) -> Query:
    queries = set(map(_as_query, parts))
    if MATCH_ALL in queries and not needs_all:
        return MATCH_ALL
    queries.discard(MATCH_ALL)
    return queries.pop() if len(queries) == 1 else Query(needs_all, frozenset(queries))
