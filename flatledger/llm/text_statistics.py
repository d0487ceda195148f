"""Document-level statistics that measure how prose-like a text is, for any whitespace-delimited language."""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from flatledger.llm.arrays import (
    flatten_non_empty,
    flatten_bytes,
    to_list_array,
    offsets_to_row_indices,
    split_words,
)
from flatledger.llm.columns import map_texts

CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".,;:",
    "exclamations": "!?",
    "symbols": "#$%&*+/<=>@[\\]^_`{|}~",
}
SHORT_WORD_BYTES = 3

STATISTICS = [
    "words",
    "bytes_per_word",
    "words_per_line",
    *CHARACTER_CLASSES,
    "short_words",
    "commonest_word",
    "repeated_words",
    "repeated_word_pairs",
    "repeated_lines",
]


def statistics_column() -> Column:
    """Return the `STATISTICS` of the `text` column as an array of doubles."""

    def compute(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in chunks:
            yield to_list_array(
                text_statistics(texts).ravel(),
                np.arange(len(texts) + 1) * len(STATISTICS),
            )

    return map_texts(compute, "array<double>")


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of `STATISTICS` per text: three log-scaled sizes, then square roots of ratios. Zeros if empty."""
    n_texts = len(texts)
    words, word_offsets = split_words(texts)
    lines, line_offsets = flatten_non_empty(pc.split_pattern(texts, "\n"))
    n_words = np.diff(word_offsets)
    row_indices = offsets_to_row_indices(word_offsets)
    per_word = 1 / np.maximum(n_words, 1)
    per_line = 1 / np.maximum(np.diff(line_offsets), 1)

    codes = words.indices.to_numpy().astype(np.int64)
    word_lengths = pc.binary_length(words.dictionary).to_numpy()[codes]
    is_same_text = row_indices[1:] == row_indices[:-1]
    bigram_codes = (
        pa.array((codes[:-1] << 32 | codes[1:])[is_same_text])
        .dictionary_encode()
        .indices.to_numpy()
    )
    word_repeats, top_word_repeats = _count_repeats(row_indices, codes, n_texts)

    sizes = [
        n_words,
        np.bincount(row_indices, word_lengths, n_texts) * per_word,
        n_words * per_line,
    ]
    ratios = [
        *_class_shares(texts),
        np.bincount(row_indices, word_lengths <= SHORT_WORD_BYTES, n_texts) * per_word,
        top_word_repeats * per_word,
        word_repeats * per_word,
        _count_repeats(row_indices[1:][is_same_text], bigram_codes, n_texts)[0]
        * per_word,
        _count_repeats(
            offsets_to_row_indices(line_offsets), lines.indices.to_numpy(), n_texts
        )[0]
        * per_line,
    ]
    return np.column_stack([*np.log1p(sizes), *np.sqrt(ratios)])


def _class_shares(texts: pa.Array) -> np.ndarray:
    """Return the fraction of each text's bytes that falls in each of the `CHARACTER_CLASSES`."""
    data, offsets = flatten_bytes(texts)
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(CHARACTER_CLASSES.values(), start=1):
        byte_to_class[list(characters.encode())] = class_id
    class_ids = byte_to_class[data]
    class_positions = (
        np.flatnonzero(class_ids == i + 1) for i in range(len(CHARACTER_CLASSES))
    )
    return np.array(
        [np.diff(np.searchsorted(positions, offsets)) for positions in class_positions]
    ) / np.maximum(np.diff(offsets), 1)


def _count_repeats(
    row_indices: np.ndarray, codes: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's repeats (occurrences after the first), both in total and for its most frequent item."""
    keys, counts = np.unique(row_indices << 32 | codes, return_counts=True)
    max_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(max_repeats, keys >> 32, counts - 1)
    return np.bincount(keys >> 32, counts - 1, n_texts), max_repeats
