"""Helpers for processing text as flat arrays within a task. `offsets` always has one more entry than there are
rows: row i of a flat array is `values[offsets[i]:offsets[i + 1]]`.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are many times larger than the input text, so tasks process it in chunks of about this size.
CHUNK_BYTES = 2 * 1024 * 1024


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def slice_by_budget(sizes: np.ndarray, budget: int) -> list[slice]:
    """Group consecutive items into slices with a total size of about `budget`. Items are never split."""
    split_points = np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // budget)) + 1
    return [
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(sizes)])
        if end > start
    ]


def chunk_slices(texts: pa.Array, n_bytes: int = CHUNK_BYTES) -> list[slice]:
    return slice_by_budget(pc.binary_length(texts).to_numpy(), n_bytes)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def to_string_list(values: pa.Array) -> list[str]:
    return values.to_numpy(zero_copy_only=False).tolist()


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of a string or binary array, and the row offsets."""
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(values) + 1, 4 * values.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the raw bytes of each row's values."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a numeric list array into values and row offsets. The array must not contain nulls."""
    return pc.list_flatten(lists).to_numpy(), sizes_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split each text on ASCII whitespace and return the words and row offsets."""
    return flatten_non_empty(pc.ascii_split_whitespace(texts))


def flatten_non_empty(parts: pa.ListArray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Flatten lists of strings into values and row offsets, dropping empty strings."""
    flat = parts.flatten()
    is_non_empty = pc.binary_length(flat).to_numpy() > 0
    return (
        flat.filter(is_non_empty).dictionary_encode(),
        sizes_to_offsets(is_non_empty)[parts.offsets.to_numpy()],
    )
