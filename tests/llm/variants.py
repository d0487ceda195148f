"""Brute-force reference implementation that groups spelling variants by enumerating all single-character edits."""

import re

from flatledger.llm.spelling_variants import VariantThresholds
from tests.llm.corpus import lower_ascii


def extract_letter_runs(text: str | None) -> list[str]:
    return re.findall("[a-zÀ-ÿ]+", lower_ascii(text))


def brute_force_variants(
    counts: dict[str, int], thresholds: VariantThresholds
) -> list[tuple]:
    """Return sorted (word, form, root, n, n_near, form_n) rows."""
    vocab = {
        word: n
        for word, n in counts.items()
        if len(word) >= thresholds.min_length and n >= thresholds.min_count
    }
    letters = {"", *"".join(vocab)}

    def find_neighbours(word):
        splits = [
            (word[:i], word[i + gap :]) for i in range(len(word) + 1) for gap in (0, 1)
        ]
        return {
            edit
            for left, right in splits
            for letter in letters
            if (edit := left + letter + right) in vocab
        } - {word}

    def find_dominant_form(word):
        best = min(
            neighbours[word], key=lambda other: (-vocab[other], other), default=None
        )
        return (
            best if best and vocab[best] >= thresholds.dominance * vocab[word] else None
        )

    def find_root(word):
        return find_root(find_dominant_form(word)) if find_dominant_form(word) else word

    neighbours = {word: find_neighbours(word) for word in vocab}
    return sorted(
        (
            w,
            find_dominant_form(w),
            find_root(w),
            n,
            len(neighbours[w]),
            vocab.get(find_dominant_form(w)),
        )
        for w, n in vocab.items()
    )
