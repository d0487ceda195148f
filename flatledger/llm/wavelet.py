"""File format for a token shard: a wavelet matrix (Claude and Navarro, "The Wavelet Matrix", 2012).

Token ids are encoded as their frequency rank. Starting from the most significant bit of that code, each level stores
one bit-plane and stably partitions the codes by it. Planes are split into independently compressed blocks, with a
rank directory counting the 1-bits before each block, so rank and select decompress only a single block.

    MAGIC, then n_tokens, n_documents, n_symbols and block_bits
    alphabet      the token id of each code
    doc_ids       document ids, in token order
    doc_bounds    the start offset of each document, plus the final end offset
    ones          per level, the number of 1-bits before each block, plus the total
    frame_bounds  the start offset of each block's Zstandard frame, plus the final end offset
    the frames

All numbers are little-endian 64-bit integers.
"""

from typing import BinaryIO

import numpy as np
import zstandard

from flatledger.llm.arrays import sizes_to_offsets
from flatledger.llm.tokens import ID_TYPE, EncodedBatch

MAGIC = b"FLWAVE01"
BLOCK_BITS = 2**16
INT_DTYPE = np.dtype("<i8")


def write_matrix(
    stream: BinaryIO, shard: EncodedBatch, block_bits: int = BLOCK_BITS
) -> None:
    """Write a shard as a wavelet matrix. The shard must contain at least one token."""
    blocks = _blocks(len(shard.ids), block_bits)
    n_ids = int(shard.ids.max()) + 1
    counts = sum(np.bincount(shard.ids[block], minlength=n_ids) for block in blocks)
    alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    id_to_code = np.zeros(n_ids, np.min_scalar_type(len(alphabet)))
    id_to_code[alphabet] = np.arange(len(alphabet))
    codes = np.concatenate([id_to_code.take(shard.ids[block]) for block in blocks])

    compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
    rank_directory, frames = [], []
    for shift in reversed(range(_n_levels(len(alphabet)))):
        zeros, ones = [], []
        for block in blocks:
            bits = codes[block] & (1 << shift) != 0
            frames.append(compressor.compress(np.packbits(bits)))
            zeros.append(codes[block].compress(~bits))
            ones.append(codes[block].compress(bits))
        rank_directory.append(sizes_to_offsets([len(part) for part in ones]))
        codes = np.concatenate(zeros + ones)

    header = [len(shard.ids), len(shard.doc_ids), len(alphabet), block_bits]
    tables = [
        header,
        alphabet,
        shard.doc_ids,
        shard.bounds,
        *rank_directory,
        sizes_to_offsets([len(frame) for frame in frames]),
    ]
    stream.write(
        b"".join([MAGIC, np.concatenate(tables).astype(INT_DTYPE).tobytes(), *frames])
    )


class WaveletMatrix:
    """Reader for a token shard. Only metadata is held in memory; blocks are read on demand."""

    def __init__(self, file: BinaryIO):
        if file.read(len(MAGIC)) != MAGIC:
            raise ValueError("not a token shard")
        self._file = file
        self.n_tokens, n_documents, n_symbols, self._block_bits = self._numbers(
            4
        ).tolist()
        self._blocks = _blocks(self.n_tokens, self._block_bits)
        self._levels = range(_n_levels(n_symbols))
        self._alphabet = self._numbers(n_symbols).astype(ID_TYPE)
        self.doc_ids = self._numbers(n_documents)
        self.doc_bounds = self._numbers(n_documents + 1)
        ones = np.stack([self._numbers(len(self._blocks) + 1) for _ in self._levels])
        zeros = (
            np.array([*(block.start for block in self._blocks), self.n_tokens]) - ones
        )
        self._before = (zeros, ones)
        self._frame_bounds = (
            self._numbers(len(self._levels) * len(self._blocks) + 1) + file.tell()
        )
        self._inflate = zstandard.ZstdDecompressor().decompress

    def token_at(self, position: int) -> int:
        code = 0
        for level in self._levels:
            block_index, offset = divmod(position, self._block_bits)
            bit = int(self._bits(level, block_index)[offset])
            code = 2 * code + bit
            position = self._descend(level, bit, position)
        return int(self._alphabet[code])

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of `token` in the range [start, end)."""
        low, high = self._narrow(
            self._path(token), start, self.n_tokens if end is None else end
        )
        return high - low

    def occurrences(self, token: int) -> np.ndarray:
        """Return the positions of `token` in ascending order."""
        path = self._path(token)
        positions = np.arange(*self._narrow(path, 0, self.n_tokens))
        for level, bit in reversed(path):
            positions = self._select(level, bit, positions - bit * self._n_zeros(level))
        return positions

    def all_tokens(self) -> np.ndarray:
        """Decode the whole shard by inverting the partitions from the last level to the first."""
        codes = np.zeros(self.n_tokens, np.min_scalar_type(len(self._alphabet)))
        for shift, level in enumerate(reversed(self._levels)):
            partitions = np.split(codes, [self._n_zeros(level)])
            partitions[1] |= 1 << shift
            codes = np.empty_like(codes)
            for block_index, block in enumerate(self._blocks):
                bits = self._bits(level, block_index)
                for partition, block_ranks, mask in zip(
                    partitions, self._before, (~bits, bits)
                ):
                    codes[block][mask.nonzero()] = partition[
                        block_ranks[level, block_index] : block_ranks[
                            level, block_index + 1
                        ]
                    ]
        return self._alphabet[codes]

    def _path(self, token: int) -> list[tuple[int, int]]:
        """Return the (level, bit) pairs of a token's code, or an empty list if the token is not in the shard."""
        codes = np.flatnonzero(self._alphabet == token).tolist()
        return [
            (level, code >> (self._levels[-1] - level) & 1)
            for code in codes
            for level in self._levels
        ]

    def _narrow(
        self, path: list[tuple[int, int]], start: int, end: int
    ) -> tuple[int, int]:
        for level, bit in path:
            start = self._descend(level, bit, start)
            end = self._descend(level, bit, end)
        return (start, end) if path else (0, 0)

    def _descend(self, level: int, bit: int, position: int) -> int:
        return bit * self._n_zeros(level) + self._rank(level, bit, position)

    def _rank(self, level: int, bit: int, position: int) -> int:
        """Count the bits before `position` that equal `bit`."""
        block_index, offset = divmod(position, self._block_bits)
        rank_in_block = (
            np.count_nonzero(self._bits(level, block_index)[:offset] == bit)
            if offset
            else 0
        )
        return int(self._before[bit][level, block_index] + rank_in_block)

    def _select(self, level: int, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the bits that equal `bit` and have the given `ranks`, which must be ascending."""
        block_ranks = self._before[bit][level]
        positions = [
            np.flatnonzero(self._bits(level, block_index) == bit)[
                target_ranks - block_ranks[block_index]
            ]
            + block_index * self._block_bits
            for block_index, target_ranks in enumerate(
                np.split(ranks, np.searchsorted(ranks, block_ranks[1:-1]))
            )
            if len(target_ranks)
        ]
        return np.concatenate(positions) if positions else ranks

    def _n_zeros(self, level: int) -> int:
        return int(self._before[0][level, -1])

    def _bits(self, level: int, block_index: int) -> np.ndarray:
        frame_index = level * len(self._blocks) + block_index
        start, end = self._frame_bounds[frame_index : frame_index + 2].tolist()
        self._file.seek(start)
        packed = np.frombuffer(self._inflate(self._file.read(end - start)), np.uint8)
        return np.unpackbits(
            packed,
            count=self._blocks[block_index].stop - self._blocks[block_index].start,
        ).view(bool)

    def _numbers(self, count: int) -> np.ndarray:
        return np.frombuffer(
            self._file.read(count * INT_DTYPE.itemsize), INT_DTYPE, count
        )


def _n_levels(n_symbols: int) -> int:
    return max(1, (n_symbols - 1).bit_length())


def _blocks(n_tokens: int, block_bits: int) -> list[slice]:
    return [
        slice(start, min(start + block_bits, n_tokens))
        for start in range(0, n_tokens, block_bits)
    ]
