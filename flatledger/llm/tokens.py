"""Tokenize full texts, encoding each distinct word only once."""

import os
import re
import string
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from pathlib import Path
from struct import pack
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from flatledger.llm.arrays import (
    sizes_to_offsets,
    chunk_slices,
    flatten_bytes,
    split_words,
    to_string_list,
)
from flatledger.llm.columns import sanitized_text

ID_TYPE = np.dtype("<u4")

# A task clears its word cache once it exceeds this size. This affects performance but not results.
REMEMBERED_WORDS = 500_000
# Latin, Greek and Cyrillic, whose letters do not compose with each other under any Unicode normalization form.
PLAIN_SCRIPTS = range(0x530)


class EncodedBatch(NamedTuple):
    """A batch of documents with their token ids in one flat array."""

    doc_ids: np.ndarray
    ids: np.ndarray
    bounds: np.ndarray


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def pack_ids(ids: list[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)


def select_texts_with_id(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and the full `text`, dropping rows with a null id."""
    return documents.select(
        col("doc_id").cast("bigint"), sanitized_text().alias("text")
    ).dropna(subset="doc_id")


class WordEncodingCache:
    """Caches token ids per distinct word and reuses them for each occurrence.

    `encode_words` returns (word, packed ids) pairs.
    """

    def __init__(
        self, encode_words: Callable[[list[str]], Iterable[tuple[str, bytes]]]
    ):
        self._encode_words = encode_words
        self._known: dict[str, bytes] = {}

    def encode(
        self, words: pa.DictionaryArray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        cache = self._known
        vocabulary = to_string_list(words.dictionary)
        if len(cache) > REMEMBERED_WORDS:
            cache.clear()
        cache.update(
            self._encode_words([word for word in vocabulary if word not in cache])
        )
        packed_ids = pa.array([cache[word] for word in vocabulary], pa.binary())
        data, word_offsets = flatten_bytes(packed_ids.take(words.indices))
        return data.view(ID_TYPE), word_offsets[offsets] // ID_TYPE.itemsize


class DocumentEncoder:
    """Encodes texts using a `tokenizers` library file. The only special token added is `end_id`, after each text.

    The file is read on the driver and its contents are serialized with the tasks.
    """

    def __init__(self, path: str, end_id: int):
        self._definition = Path(path).read_text("utf-8")
        self._end_id = end_id

    def in_groups(
        self, batches: Iterator[pa.RecordBatch], n_tokens: int
    ) -> Iterator[EncodedBatch]:
        """Encode (doc_id, text) rows, yielding a group of whole documents as soon as it reaches `n_tokens` tokens."""
        encode = self._load()
        doc_ids, id_arrays, n_buffered = [], [], 0
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in chunk_slices(batch["text"])
        ):
            ids, offsets = encode(chunk["text"].cast(pa.string()))
            terminated_ids = np.insert(ids, offsets[1:], self._end_id)
            documents = np.split(
                terminated_ids, (offsets + np.arange(len(offsets)))[1:-1]
            )
            for doc_id, token_ids in zip(chunk["doc_id"].to_pylist(), documents):
                doc_ids.append(doc_id)
                id_arrays.append(token_ids)
                n_buffered += len(token_ids)
                if n_buffered >= n_tokens:
                    group = _build_encoded_batch(doc_ids, id_arrays)
                    doc_ids = []
                    id_arrays = []
                    n_buffered = 0
                    yield group
        if id_arrays:
            group = _build_encoded_batch(doc_ids, id_arrays)
            id_arrays = []
            yield group

    def _load(self) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
        # Disable tokenizer parallelism because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()

        def encode(text: str) -> bytes:
            return pack_ids(
                tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            )

        def encode_full_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            data, offsets = flatten_bytes(
                pa.array(map(encode, to_string_list(texts)), pa.binary())
            )
            return data.view(ID_TYPE), offsets // ID_TYPE.itemsize

        # Words can be encoded independently only if the tokenizer splits on whitespace and discards it.
        probe = " Of the\tend.\n\nIt's  1 2\x0b-\x0c-\r\né "
        if encode(probe) != b"".join(map(encode, probe.split())):
            return encode_full_texts
        encode_word = _with_fast_path(tokenizer, encode)
        cache = WordEncodingCache(lambda words: zip(words, map(encode_word, words)))
        return lambda texts: cache.encode(*split_words(texts))


def _with_fast_path(
    tokenizer: Tokenizer, encode: Callable[[str], bytes]
) -> Callable[[str], bytes]:
    """Wrap `encode` with a fast path for a word made of plain letters up to its end or a punctuation mark.

    Most of the library's time goes into normalization and pre-tokenization, which treat these letters the same in any
    context. The tokenizer is therefore probed once for each letter's normalized form and the punctuation it splits on,
    and the run of letters is passed directly to its model, at a third of the cost.
    """
    if not tokenizer.normalizer or not tokenizer.pre_tokenizer:
        return encode

    def pre_tokenize(text: str) -> list[str]:
        return [
            part
            for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(
                tokenizer.normalizer.normalize_str(text)
            )
        ]

    added_token_prefixes = {
        token.content[:1] for token in tokenizer.get_added_tokens_decoder().values()
    }
    normalized = {
        letter: "".join(pre_tokenize(letter))
        for letter in map(chr, PLAIN_SCRIPTS)
        if letter.isalpha()
    }
    letter_map = {
        letter: form
        for letter, form in normalized.items()
        if pre_tokenize(f"{letter}a{letter}") == [f"{form}a{form}"]
    }
    delimiters = [
        char
        for char in string.punctuation
        if pre_tokenize(f"a{char}a") == ["a", *pre_tokenize(f"{char}a")]
    ]
    if not letter_map or not delimiters or any(map(str.isalpha, added_token_prefixes)):
        return encode
    match_plain_word = re.compile(
        f"([{''.join(letter_map)}]+)((?:[{re.escape(''.join(delimiters))}].*)?)",
        re.DOTALL,
    ).fullmatch
    translation_table = str.maketrans(letter_map)
    tokenize = tokenizer.model.tokenize
    encode_letters = lru_cache(REMEMBERED_WORDS // 4)(
        lambda letters: pack_ids([token.id for token in tokenize(letters)])
    )
    encode_suffix = lru_cache(REMEMBERED_WORDS // 100)(encode)

    def encode_word(word: str) -> bytes:
        match = match_plain_word(word)
        return (
            encode_letters(match[1].translate(translation_table))
            + encode_suffix(match[2])
            if match
            else encode(word)
        )

    return encode_word


def _build_encoded_batch(
    doc_ids: list[int], id_arrays: list[np.ndarray]
) -> EncodedBatch:
    return EncodedBatch(
        np.array(doc_ids, np.int64),
        np.concatenate(id_arrays),
        sizes_to_offsets([len(ids) for ids in id_arrays]),
    )
