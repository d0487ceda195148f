"""SentencePiece encoding and decoding, with a shared-prefix Viterbi search for encoding.

Each task splits its normalized texts into words at space markers and punctuation that no piece can span, then sorts
the distinct words. Sorted order is a depth-first traversal of their trie, so each word reuses the forward scores of
the prefix it shares with the previous word and computes only the rest. No shuffle is required.

For a unigram model, the best path has the highest total score. BPE scores are merge ranks, so maximizing their sum
does not reproduce the merge result. Instead, a piece may follow another only if running BPE on their concatenation
yields the same two pieces. Exactly one path satisfies this constraint, and it is the BPE encoding (Berglund and van
der Merwe, "Formalizing BPE Tokenization", 2023). In both cases the ids match those of the `sentencepiece` library,
which is used only to load the model and normalize text.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise
from math import inf
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, struct
from sentencepiece import SentencePieceProcessor

from flatledger.llm.arrays import (
    CHUNK_BYTES,
    to_binary_array,
    sizes_to_offsets,
    flatten_bytes,
    to_list_array,
    slice_by_budget,
    to_string_list,
)
from flatledger.llm.columns import map_texts, with_struct_fields
from flatledger.llm.tokens import REMEMBERED_WORDS, WordEncodingCache, pack_ids

# SentencePiece conventions: the space marker, and the score penalty and decoded text for unknown characters.
SPACE_MARKER = "▁"
UNKNOWN_PENALTY = 10.0
UNKNOWN_TEXT = " ⁇ "

# Bytes of text whose uncached words share one trie. Larger chunks give longer shared prefixes.
TRIE_BYTES = 8 * 1024 * 1024


def encode_pieces(documents: DataFrame, model_path: str) -> DataFrame:
    """Add the token `ids` of each full `text`, and a `round_trip` flag for whether they decode back to that text.

    No BOS or EOS id is added, so a null or empty text has no ids. Rows are encoded independently, so duplicates do
    not affect the result. The model must be a unigram or BPE model without user-defined symbols. Existing `ids` and
    `round_trip` columns are replaced.
    """
    model_proto = Path(model_path).read_bytes()

    def encode(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = SentencePieceProcessor(model_proto=model_proto)
        segmenter = Segmenter(processor)
        decoder = Decoder(processor)
        cache = WordEncodingCache(segmenter.segment)
        for texts in chunks:
            normalized = (
                processor.normalize(text.as_py()).replace(SPACE_MARKER, " ")
                for text in texts
            )
            ids, offsets = cache.encode(
                *segmenter.split(pa.array(normalized, pa.string(), size=len(texts)))
            )
            encoded = to_list_array(ids.view("<i4"), offsets)
            round_trip = pc.equal(
                pa.concat_arrays(list(decoder.decode(encoded))), texts
            )
            yield pa.StructArray.from_arrays(
                [encoded, round_trip], ["ids", "round_trip"]
            )

    return with_struct_fields(
        documents, map_texts(encode, "ids array<int>, round_trip boolean", TRIE_BYTES)
    )


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode the `ids` column of `encoded` into a `decoded` text column.

    The result is the model's normalized text, in which a literal "▁" has become a space. A null `ids` array
    decodes to an empty string, and control ids produce no output. Null or out-of-vocabulary ids decode as the unknown
    piece, and invalid UTF-8 bytes as U+FFFD.
    """
    decoder = Decoder(SentencePieceProcessor(model_proto=Path(model_path).read_bytes()))

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from decoder.decode(batch)

    return with_struct_fields(
        encoded, struct(arrow_udf(decode, "string")("ids").alias("decoded"))
    )


class Decoder:
    """Decodes token ids to text using a lookup table of each piece's bytes."""

    def __init__(self, processor: SentencePieceProcessor):
        self._surfaces = pa.array(
            [
                _piece_to_bytes(processor, piece_id)
                for piece_id in range(len(processor))
            ],
            pa.binary(),
        )
        self._unknown = processor.unk_id()
        self._added_space = (
            " " if processor.normalize("a").startswith(SPACE_MARKER) else ""
        )

    def decode(self, id_lists: pa.Array) -> Iterator[pa.Array]:
        """Decode lists of token ids, yielding the texts in chunks."""
        sizes = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        for rows in slice_by_budget(sizes, CHUNK_BYTES // 4):
            ids = id_lists[rows].flatten().fill_null(self._unknown).to_numpy()
            valid_ids = np.where(
                (ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown
            )
            data, offsets = flatten_bytes(self._surfaces.take(valid_ids))
            raw_texts = to_string_list(
                to_binary_array(data, offsets[sizes_to_offsets(sizes[rows])])
            )
            texts = [
                text.decode("utf-8", "replace").removeprefix(self._added_space)
                for text in raw_texts
            ]
            yield pa.array(texts, pa.string())


class Segmenter:
    """Viterbi segmentation over a model's vocabulary, with the space marker represented as a plain space."""

    def __init__(self, processor: SentencePieceProcessor):
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        all_ids = list(range(len(processor)))
        normal_ids = np.flatnonzero(
            ~np.any([check(all_ids) for check in special_checks], axis=0)
        ).tolist()
        pieces = [
            piece.replace(SPACE_MARKER, " ")
            for piece in processor.id_to_piece(normal_ids)
        ]
        self._scores = dict(zip(pieces, processor.get_score(normal_ids)))
        self._ids = {
            piece: pack_ids([piece_id]) for piece, piece_id in zip(pieces, normal_ids)
        }
        self._endings = {
            piece[start:] for piece in pieces for start in range(len(piece))
        }
        self._unknown_score = min(self._scores.values()) - UNKNOWN_PENALTY
        self._unknown_id = pack_ids([processor.unk_id()])
        byte_ids = processor.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
        self._byte_ids = byte_ids if processor.is_byte(byte_ids[0]) else None
        self._merges = not _is_unigram(processor)
        self._neighbours: dict[tuple[str, str], bool] = {}
        self._breaks = _build_word_break_table(pieces, self._byte_ids is not None)

    def split(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split normalized texts into words. Return the words and each text's offsets into them."""
        data, offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1 : len(data)] = self._breaks[data[:-1], data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_binary_array(data, boundaries).view(
            pa.string()
        ).dictionary_encode(), np.searchsorted(boundaries, offsets)

    def segment(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Yield each word with its packed token ids."""
        # One entry per trie node on the path from the root: (best score for the prefix, last piece of that path).
        forward, prev_word = [(0.0, "")], ""
        for word in sorted(words):
            prefix_length = 0
            for prev_char, char in zip(prev_word, word):
                if prev_char != char:
                    break
                prefix_length += 1
            del forward[prefix_length + 1 :]
            for end in range(prefix_length + 1, len(word) + 1):
                forward.append(self._best_step(word, end, forward))
            prev_word = word
            yield word, self._backtrack(forward)

    def _best_step(
        self, word: str, end: int, forward: list[tuple[float, str]]
    ) -> tuple[float, str]:
        """Return the score and last piece of the best path to `end`.

        Ties prefer the longer last piece. For BPE, only one path is valid.
        """
        scores = self._scores
        suffixes = self._endings
        best = (-inf, "")
        start, piece = end - 1, word[end - 1]
        score = scores.get(piece, self._unknown_score)
        while True:
            if score is not None:
                prefix_score, prev_piece = forward[start]
                if self._merges:
                    if self._may_follow(prev_piece, piece):
                        return prefix_score + score, piece
                elif prefix_score + score >= best[0]:
                    best = (prefix_score + score, piece)
            start -= 1
            if start < 0 or (piece := word[start:end]) not in suffixes:
                return best
            score = scores.get(piece)

    def _may_follow(self, left: str, right: str) -> bool:
        allowed = self._neighbours.get((left, right))
        if allowed is None:
            if len(self._neighbours) > REMEMBERED_WORDS:
                self._neighbours.clear()
            allowed = self._neighbours[left, right] = self._merge(left + right) == (
                [left, right] if left else [right]
            )
        return allowed

    def _merge(self, text: str) -> list[str]:
        """Apply BPE merges to `text`, taking the highest-scoring adjacent pair first and the leftmost on ties."""
        parts, get_score = list(text), self._scores.get
        while len(parts) > 1:
            scores = [
                get_score(left + right, -inf) for left, right in zip(parts, parts[1:])
            ]
            if (best_score := max(scores)) == -inf:
                break
            index = scores.index(best_score)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts

    def _backtrack(self, forward: list[tuple[float, str]]) -> bytes:
        ids, end = [], len(forward) - 1
        while end:
            piece = forward[end][1]
            ids.append(self._ids.get(piece) or self._fall_back(piece))
            end -= len(piece)
        if self._byte_ids is None:
            ids = [
                key if key == self._unknown_id else b"".join(group)
                for key, group in groupby(ids)
            ]
        return b"".join(reversed(ids))

    def _fall_back(self, character: str) -> bytes:
        return (
            pack_ids([self._byte_ids[byte] for byte in character.encode()])
            if self._byte_ids
            else self._unknown_id
        )


def _build_word_break_table(pieces: list[str], has_byte_fallback: bool) -> np.ndarray:
    """Build a lookup table of whether each pair of adjacent bytes has a word boundary between them.

    Boundaries occur next to non-letter ASCII characters, unless a piece or a run of unknown characters could span
    both bytes.
    """
    vocabulary = set(pieces)
    separators = [
        byte
        for byte in range(128)
        if not chr(byte).isalpha() and (has_byte_fallback or chr(byte) in vocabulary)
    ]
    breaks = np.zeros((256, 256), bool)
    breaks[separators] = breaks[:, separators] = True
    for pair in {pair for piece in pieces for pair in pairwise(piece.encode())}:
        breaks[pair] = False
    return breaks


def _is_unigram(processor: SentencePieceProcessor) -> bool:
    """Detect a unigram model by its support for n-best encoding, since the library does not expose the model type."""
    try:
        return bool(processor.nbest_encode_as_ids("a", 2))
    except RuntimeError:
        return False


def _piece_to_bytes(processor: SentencePieceProcessor, piece_id: int) -> bytes:
    piece = processor.id_to_piece(piece_id)
    if processor.is_byte(piece_id):
        return bytes.fromhex(piece[3:5])
    if processor.is_control(piece_id):
        return b""
    return (
        UNKNOWN_TEXT
        if processor.is_unknown(piece_id)
        else piece.replace(SPACE_MARKER, " ")
    ).encode()
