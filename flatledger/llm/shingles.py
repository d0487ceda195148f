"""Word shingle sets of full texts, represented as 64-bit hashes."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from flatledger.llm.arrays import (
    sizes_to_offsets,
    distinct,
    to_list_array,
    split_words,
    to_string_list,
)
from flatledger.llm.columns import map_texts

# An odd multiplier with well-mixed bits, 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's `width`-word shingles, after lowercasing A-Z.

    A text with fewer than `width` words has one shingle containing all of them. A text with no words has none.
    """
    words, offsets = split_words(pc.ascii_lower(texts))
    vocab_hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, to_string_list(words.dictionary.view(pa.binary()))
        ),
        np.uint64,
    )
    # Zero-pad each text so that shingles never span two texts and a short text still fills one shingle.
    padded = np.insert(
        vocab_hashes[words.indices.to_numpy()], np.repeat(offsets[1:], width), 0
    )
    hashes = np.zeros(len(padded) - width, np.uint64)
    for shift in range(width):
        hashes = (hashes ^ padded[shift : shift + len(hashes)]) * HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    hash_sets = []
    for row, (start, end) in enumerate(pairwise(offsets.tolist())):
        n_shingles = max(end - start - width + 1, min(end - start, 1))
        hash_sets.append(distinct(hashes[start + row * width :][:n_shingles]))
    return hash_sets


def shingle_set_summary(width: int) -> Column:
    """Return a struct column with the `size` and 128-bit `fingerprint` of each text's shingle set."""

    def summarize(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in chunks:
            hash_sets = shingle_sets(texts, width)
            fields = [
                pa.array(map(len, hash_sets), pa.int64()),
                pa.array(map(xxhash.xxh3_128_digest, hash_sets), pa.binary()),
            ]
            yield pa.StructArray.from_arrays(fields, ["size", "fingerprint"])

    return map_texts(summarize, "size bigint, fingerprint binary")


def shingle_set_members(width: int, bits: int, fraction: float = 1.0) -> Column:
    """Return each text's shingle hashes in the lowest `fraction` of the hash space, masked to their low `bits` bits."""
    max_hash = np.uint64(min(int(fraction * 2**64), 2**64 - 1))
    mask = np.uint64(2**bits - 1)

    def sample_hashes(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in chunks:
            hash_sets = [
                hashes[hashes <= max_hash] for hashes in shingle_sets(texts, width)
            ]
            yield to_list_array(
                (np.concatenate(hash_sets) & mask).view(np.int64),
                sizes_to_offsets(list(map(len, hash_sets))),
            )

    return map_texts(sample_hashes, "array<bigint>")
