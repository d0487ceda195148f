"""Set similarity join between a batch of probe sets and a trie of ordered sets, run within a single task."""

from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np

from flatledger.llm.arrays import distinct

# Maximum number of (token, probe) matrix cells held in memory during one traversal.
MAX_CELLS_IN_MEMORY = 2**23


class OrderedSet(NamedTuple):
    """A set of `size` elements that represents `n_copies` documents.

    `tokens` holds its elements in the global sort order, excluding those that appear in no other set.
    """

    set_id: int
    size: int
    n_copies: int
    tokens: np.ndarray


Links = tuple[OrderedSet, np.ndarray, np.ndarray]


class Node(NamedTuple):
    """A trie node, with the `label` of its incoming edge and the sets that terminate at it (`ends`).

    Over all sets in its subtree, `least_size` is the minimum set size and `most_left` is the maximum number of tokens
    remaining after this node.
    """

    label: np.ndarray
    ends: list[OrderedSet]
    children: list["Node"]
    least_size: int
    most_left: int


class SetTrie:
    """A path-compressed trie of ordered sets. Every set must have at least one token."""

    def __init__(self, members: list[OrderedSet]):
        self._tokens = distinct(np.concatenate([member.tokens for member in members]))
        self._roots = []
        pending = [
            (
                self._roots,
                sorted(
                    members, key=lambda member: member.tokens.astype(">i8").tobytes()
                ),
                0,
            )
        ]
        while pending:
            siblings, subtree_members, depth = pending.pop()
            for _, branch in groupby(
                subtree_members, key=lambda member: member.tokens[depth]
            ):
                branch = list(branch)
                prefix = _common_prefix(
                    branch[0].tokens[depth:], branch[-1].tokens[depth:]
                )
                end = depth + len(prefix)
                node = Node(
                    label=np.searchsorted(self._tokens, prefix),
                    ends=[member for member in branch if len(member.tokens) == end],
                    children=[],
                    least_size=min(member.size for member in branch),
                    most_left=max(len(member.tokens) for member in branch) - end,
                )
                siblings.append(node)
                pending.append((node.children, branch[len(node.ends) :], end))

    def links(
        self, probes: list[OrderedSet], percent: int, each_once: bool = True
    ) -> Iterator[Links]:
        """Yield (member, probe indices, overlap sizes) for matches with at least `percent`% Jaccard similarity.

        With `each_once`, a probe matches only members that precede it by (size, id), which avoids duplicate pairs in
        a self-join.
        """
        batch_size = max(1, MAX_CELLS_IN_MEMORY // len(self._tokens))
        for start in range(0, len(probes), batch_size):
            for member, probe_indices, overlaps in self._walk(
                probes[start : start + batch_size], percent, each_once
            ):
                yield member, probe_indices + start, overlaps

    def _walk(
        self, probes: list[OrderedSet], percent: int, each_once: bool
    ) -> Iterator[Links]:
        """Traverse the trie with all probes at once, computing each edge's overlap once for its whole subtree."""
        ids, sizes = np.array(
            [(probe.set_id, probe.size) for probe in probes], np.int64
        ).T
        has_token = np.zeros((len(self._tokens), len(probes)), np.uint8)
        for probe_index, probe in enumerate(probes):
            positions = np.searchsorted(self._tokens, probe.tokens).clip(
                max=len(self._tokens) - 1
            )
            has_token[
                positions[self._tokens[positions] == probe.tokens], probe_index
            ] = 1
        prefix_counts = np.cumsum(has_token, axis=0, dtype=np.int32)

        stack = [
            (root, np.arange(len(probes)), np.zeros(len(probes), np.int64))
            for root in self._roots
        ]
        while stack:
            node, active, overlaps = stack.pop()
            overlaps = (
                overlaps + has_token[node.label].sum(axis=0, dtype=np.int32)[active]
            )
            # Further overlap is bounded by the tokens remaining in the probe and in the subtree's longest set.
            max_overlaps = overlaps + np.minimum(
                node.most_left,
                (prefix_counts[-1] - prefix_counts[node.label[-1]])[active],
            )
            is_candidate = _is_similar(
                max_overlaps, sizes[active], node.least_size, percent
            )
            active, overlaps = active[is_candidate], overlaps[is_candidate]
            if not len(active):
                continue
            stack += [(child, active, overlaps) for child in node.children]
            for member in node.ends:
                sorts_after = (sizes[active] > member.size) | (
                    sizes[active] == member.size
                ) & (ids[active] > member.set_id)
                is_match = (sorts_after | (not each_once)) & _is_similar(
                    overlaps, sizes[active], member.size, percent
                )
                if is_match.any():
                    yield member, active[is_match], overlaps[is_match]


def _is_similar(
    overlaps: np.ndarray, sizes: np.ndarray, other_size: int, percent: int
) -> np.ndarray:
    return 100 * overlaps >= percent * (sizes + other_size - overlaps)


def _common_prefix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    min_length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:min_length] != right[:min_length])
    return left[: mismatches[0] if len(mismatches) else min_length]
