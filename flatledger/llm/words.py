"""Word tokenization that strips punctuation. A word is a run of ASCII letters, digits and non-ASCII characters."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    translate,
    when,
)

from flatledger.llm.arrays import to_binary_array, flatten_bytes, split_words

NORMALIZED_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Byte lookup table: word bytes map to their lowercase form, all other bytes to a space.
_NORMALIZATION_TABLE = np.frombuffer(
    bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower(),
    np.uint8,
)


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z and leave all other letters unchanged. Pure ASCII text uses `lower`, which is much faster."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def normalized_word_array(text: Column) -> Column:
    """Split a text into an array of words, with A-Z lowercased."""
    return regexp_extract_all(lower_ascii(text), lit(NORMALIZED_WORD), 0)


def split_normalized_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Tokenize Arrow texts like `normalized_word_array`, returning the words and their per-text offsets."""
    data, offsets = flatten_bytes(texts)
    return split_words(
        to_binary_array(_NORMALIZATION_TABLE[data], offsets).view(pa.string())
    )


def count_remaining_words(offsets: np.ndarray) -> np.ndarray:
    """For each word, count the words from it (inclusive) to the end of its text."""
    return np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1])


def build_ngrams(
    words: pa.DictionaryArray, starts: np.ndarray, ngram_size: int
) -> pa.Array:
    """Return the space-joined n-gram of `ngram_size` words at each position in `starts`."""
    return pc.binary_join_element_wise(
        *(words.take(starts + k).dictionary_decode() for k in range(ngram_size)), " "
    )
