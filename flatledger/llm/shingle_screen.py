"""A Bloom filter that drops most non-matching corpus shingles before a join, with no false negatives.

The filter size is capped regardless of the number of shingles, so it can always be broadcast. Once the cap is
reached, adding shingles only raises the false positive rate. All bits for a shingle are stored in one 64-bit cell,
so a membership test is a single lookup.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import bit_or

from flatledger.llm.arrays import offsets_to_row_indices, to_string_list
from flatledger.llm.columns import map_texts, with_struct_fields
from flatledger.llm.shingles import HASH_MULTIPLIER
from flatledger.llm.words import (
    split_normalized_words,
    build_ngrams,
    count_remaining_words,
)
from flatledger.scratch import Measured

# 16 MB. At one shingle per cell, the false positive rate is about 1 in 4,000.
MAX_CELLS = 2**21
CELLS_PER_SHINGLE = 8
_BIT_SHIFTS = np.array([40, 46, 52, 58], np.uint64)


def find_matching_shingles(
    targets: Measured, widths: list[int], max_cells: int = MAX_CELLS
) -> Column:
    """Return a struct column of each text's `n_words` and `hits`, each a `shingle` and its first word's `position`.

    Hits include every word n-gram with a length in `widths` that appears in the `shingle` column of `targets`, plus
    a few false positives.
    """
    n_cells = min(max_cells, CELLS_PER_SHINGLE * max(targets.n_rows, 1))
    bloom = targets.rows.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(targets, widths, n_cells)
    )

    def probe_filter(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in chunks:
            words, offsets = split_normalized_words(texts)
            n_remaining = count_remaining_words(offsets)
            starts = []
            shingles = []
            for width, hashes in _iter_ngram_hashes(words, widths):
                cells, bits = _bloom_positions(hashes, n_cells)
                starts.append(
                    np.flatnonzero(
                        (bloom.value[cells] & bits == bits) & (n_remaining >= width)
                    )
                )
                shingles.append(build_ngrams(words, starts[-1], width))
            hits = _group_hits_by_text(
                np.concatenate(starts), pa.concat_arrays(shingles), offsets
            )
            yield pa.StructArray.from_arrays(
                [np.diff(offsets), hits], ["n_words", "hits"]
            )

    return map_texts(
        probe_filter,
        "n_words bigint, hits array<struct<position bigint, shingle string>>",
    )


def _build_bloom_filter(
    targets: Measured, widths: list[int], n_cells: int
) -> np.ndarray:
    def hash_shingles(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for shingles in chunks:
            words, offsets = split_normalized_words(shingles)
            shingle_hashes = np.zeros(len(shingles), np.uint64)
            for width, hashes in _iter_ngram_hashes(words, widths):
                matching_rows = np.flatnonzero(np.diff(offsets) == width)
                shingle_hashes[matching_rows] = hashes[offsets[matching_rows]]
            cells, bits = _bloom_positions(shingle_hashes, n_cells)
            yield pa.StructArray.from_arrays(
                [cells, bits.view(np.int64)], ["cell", "bits"]
            )

    hashed = with_struct_fields(
        targets.rows.select("shingle").toDF("text"),
        map_texts(hash_shingles, "cell bigint, bits bigint"),
    )
    cell_bits = hashed.groupBy("cell").agg(bit_or("bits").alias("bits")).toArrow()
    cells = np.zeros(n_cells, np.int64)
    cells[cell_bits["cell"].to_numpy()] = cell_bits["bits"].to_numpy()
    return cells.view(np.uint64)


def _iter_ngram_hashes(
    words: pa.DictionaryArray, widths: list[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each width with the hash of the n-gram starting at each word.

    Hashes of n-grams that extend past the end of their text are invalid and must be ignored.
    """
    vocab_hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, to_string_list(words.dictionary.view(pa.binary()))
        ),
        np.uint64,
    )
    word_hashes = vocab_hashes[words.indices.to_numpy()]
    hashes = np.zeros(len(words), np.uint64)
    for width in range(1, max(widths) + 1):
        hashes = (hashes ^ np.roll(word_hashes, 1 - width)) * HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
        if width in widths:
            yield width, hashes


def _bloom_positions(hashes: np.ndarray, n_cells: int) -> tuple[np.ndarray, np.ndarray]:
    bits = np.bitwise_or.reduce(
        [np.uint64(1) << (hashes >> shift & np.uint64(63)) for shift in _BIT_SHIFTS]
    )
    return hashes.astype(np.uint32).astype(np.int64) * n_cells >> 32, bits


def _group_hits_by_text(
    starts: np.ndarray, shingles: pa.Array, offsets: np.ndarray
) -> pa.Array:
    order = np.argsort(starts, kind="stable")
    hit_offsets = np.searchsorted(starts[order], offsets)
    positions = starts[order] - offsets[offsets_to_row_indices(hit_offsets)]
    hits = pa.StructArray.from_arrays(
        [positions, shingles.take(order)], ["position", "shingle"]
    )
    return pa.ListArray.from_arrays(pa.array(hit_offsets, pa.int32()), hits)
