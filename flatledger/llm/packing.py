"""Hierarchical multi-length packing of documents into training sequences.

Documents are hash-partitioned into pools of bounded size, which also mixes their sources. Within each pool:

1. Split each document at multiples of the longest window size and assign each piece to the shortest tier it fits.
2. Starting from the longest tier, pack the tier's pieces using best-fit decreasing.
3. Fill the remaining space with whole pieces from the shorter tiers.
4. Fill any gaps left by splitting the pieces of the tier's least-full windows. Leftovers move down a tier.
5. Group each tier's windows into training steps with equal token counts and similar attention cost.

The algorithm follows Yao et al., "Hierarchical Balance Packing", 2025.
"""

from bisect import bisect_left, insort
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, groupby
from math import ceil
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from flatledger.llm.arrays import to_binary_array, sizes_to_offsets
from flatledger.llm.tokens import (
    ID_TYPE,
    DocumentEncoder,
    EncodedBatch,
    select_texts_with_id,
    pack_ids,
)
from flatledger.session import full_parallelism

POOL_BYTES = 16 * 1024 * 1024
# Per-document overhead added to the text size, so that pools of tiny documents are also bounded.
DOCUMENT_BYTES = 256
# Cap on shuffle partitions, as a multiple of the normal parallelism. Above it, each task packs several pools in turn.
MOST_WAVES = 16

_NUMERIC_COLUMNS = [
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "window",
    "step_id",
    "device",
]


@dataclass(frozen=True)
class PackingConfig:
    """Window sizes in ascending order and the number of devices per training step.

    Windows in the longest tier may leave up to `slack` tokens unused, to avoid splitting a document for a small gap.
    """

    tiers: tuple[int, ...] = (128, 512, 2048)
    devices: int = 8
    slack: int = 8

    def __post_init__(self):
        if (
            not self.tiers
            or self.tiers[0] < 1
            or list(self.tiers) != sorted(set(self.tiers))
            or self.devices < 1
        ):
            raise ValueError(
                "tiers must be positive and ascending, and there must be a device"
            )


class Piece(NamedTuple):
    length: int
    document: int
    start: int

    def cut(self, size: int) -> list["Piece"]:
        return [
            self.part(offset, min(offset + size, self.length))
            for offset in range(0, self.length, size)
        ]

    def part(self, start: int, end: int) -> "Piece":
        return self._replace(length=end - start, start=self.start + start)


class Window:
    def __init__(self, size: int):
        self.gap, self.pieces = size, []

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.gap -= piece.length

    def take(self, max_tokens: int) -> Piece:
        """Remove and return the last piece, or only its last `max_tokens` tokens if it is longer."""
        piece = self.pieces.pop()
        self.gap += piece.length
        if piece.length <= max_tokens:
            return piece
        self.add(piece.part(0, piece.length - max_tokens))
        return piece.part(piece.length - max_tokens, piece.length)

    def attention_cost(self) -> int:
        return sum(piece.length**2 for piece in self.pieces)


def pack_documents(
    documents: DataFrame,
    encoder: DocumentEncoder,
    config: PackingConfig = PackingConfig(),
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenize and pack `documents` (doc_id, text), returning one row per piece. Each token is in exactly one piece.

    A piece covers `length` tokens from position `start` of document `doc_id`, which has `doc_tokens` tokens in total.
    Its token ids are stored in `ids` as little-endian unsigned 32-bit integers. It is placed at `offset` in
    `sequence_id`, a sequence of `window` tokens assigned to `device` in `step_id`.

    Windows are full, except for the configured slack and one shortest-tier window per pool. The last step of each
    tier in a pool may be incomplete. The result is independent of input partitioning and order, but for large inputs
    it depends on the cluster's parallelism.

    A null or empty text is encoded as just the end token. Rows with a duplicate doc_id are all packed; rows with a
    null doc_id are dropped. Other columns are ignored.
    """
    texts = select_texts_with_id(documents)
    total_bytes = (
        texts.agg(F.sum(octet_length("text").cast("bigint") + DOCUMENT_BYTES)).first()[
            0
        ]
        or 1
    )
    n_pools = ceil(total_bytes / pool_bytes)
    pools_per_task = ceil(n_pools / (MOST_WAVES * full_parallelism(texts.sparkSession)))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_id = TaskContext.get().partitionId() << 32
        sequence_ids = count(first_id)
        step_ids = count(first_id)
        for _, slices in groupby(_iter_pool_slices(batches), key=itemgetter(0)):
            # Text rarely has more tokens than bytes, so only oversized pools are split.
            for pool in encoder.in_groups(map(itemgetter(1), slices), pool_bytes):
                yield from _iter_piece_batches(pool, config, sequence_ids, step_ids)

    row_hash = xxhash64("doc_id", "text")
    pools = texts.repartition(ceil(n_pools / pools_per_task), row_hash).withColumn(
        "pool", pmod(row_hash, pools_per_task)
    )
    schema = ", ".join(f"{name} bigint" for name in _NUMERIC_COLUMNS) + ", ids binary"
    return pools.sortWithinPartitions("pool", "doc_id", "text").mapInArrow(
        pack_partition, schema
    )


def assemble_sequences(pieces: DataFrame, pad_id: int = 0) -> DataFrame:
    """Return one row per sequence, with `ids` padded to the window size and piece `lengths` for the attention mask."""
    sequences = pieces.groupBy("sequence_id", "window", "step_id", "device").agg(
        sort_array(collect_list(struct("offset", "length", "ids"))).alias("pieces")
    )
    concatenated = aggregate(
        col("pieces.ids"), lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded = rpad(
        concatenated,
        (col("window") * ID_TYPE.itemsize).cast("int"),
        lit(pack_ids([pad_id])),
    )
    return sequences.withColumns({"lengths": col("pieces.length"), "ids": padded}).drop(
        "pieces"
    )


def fill_tiers(
    lengths: list[int], config: PackingConfig
) -> Iterator[tuple[int, list[Window]]]:
    """Pack documents of the given lengths and yield (window size, windows) for each tier, longest first."""
    max_size = config.tiers[-1]
    pending = [
        piece
        for doc_index, length in enumerate(lengths)
        for piece in Piece(length, doc_index, 0).cut(max_size)
    ]
    for next_size, size in reversed(list(zip((0, *config.tiers), config.tiers))):
        windows = _pack_best_fit(
            [piece for piece in pending if piece.length > next_size], size
        )
        pending = sorted(piece for piece in pending if piece.length <= next_size)
        for window in windows:
            while n_fitting := bisect_left(pending, (window.gap + 1,)):
                window.add(pending.pop(n_fitting - 1))
        filled, unfilled = _close_gaps(windows, config.slack if size == max_size else 0)
        if next_size:
            pending += [
                part
                for window in unfilled
                for piece in window.pieces
                for part in piece.cut(next_size)
            ]
        yield size, filled if next_size else filled + unfilled


def balance_steps(
    windows: list[Window], per_device: int, devices: int
) -> Iterator[list[tuple[int, Window]]]:
    """Yield each step's (device, window) pairs, grouping windows by attention cost and assigning in zigzag order."""
    by_cost = sorted(windows, key=Window.attention_cost, reverse=True)
    device_order = [*range(devices), *reversed(range(devices))] * per_device
    for start in range(0, len(by_cost), per_device * devices):
        yield list(zip(device_order, by_cost[start : start + per_device * devices]))


def _pack_best_fit(pieces: list[Piece], size: int) -> list[Window]:
    windows, gaps = [], []
    for piece in sorted(pieces, reverse=True):
        best_fit = bisect_left(gaps, (piece.length,))
        if best_fit == len(gaps):
            gaps.append((size, len(windows)))
            windows.append(Window(size))
        _, window_index = gaps.pop(best_fit)
        windows[window_index].add(piece)
        insort(gaps, (windows[window_index].gap, window_index))
    return windows


def _close_gaps(windows: list[Window], slack: int) -> tuple[list[Window], list[Window]]:
    """Move tokens from the emptiest windows to the fullest. Return the filled windows and at most one unfilled one."""
    filled = [window for window in windows if window.gap <= slack]
    unfilled = deque(
        sorted(
            (window for window in windows if window.gap > slack),
            key=lambda window: window.gap,
        )
    )
    while len(unfilled) > 1:
        unfilled[0].add(unfilled[-1].take(unfilled[0].gap))
        if not unfilled[-1].pieces:
            unfilled.pop()
        if unfilled[0].gap <= slack:
            filled.append(unfilled.popleft())
    return filled, list(unfilled)


def _iter_pool_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        pool_ids, starts, sizes = np.unique(
            batch["pool"].to_numpy(), return_index=True, return_counts=True
        )
        yield from zip(pool_ids, map(batch.slice, starts, sizes))


def _iter_piece_batches(
    pool: EncodedBatch,
    config: PackingConfig,
    sequence_ids: Iterator[int],
    step_ids: Iterator[int],
) -> Iterator[pa.RecordBatch]:
    lengths = np.diff(pool.bounds).tolist()
    doc_ids = pool.doc_ids.tolist()
    doc_offsets = pool.bounds.tolist()
    for size, windows in fill_tiers(lengths, config):
        rows, ids = [], []
        for step, step_id in zip(
            balance_steps(windows, config.tiers[-1] // size, config.devices), step_ids
        ):
            for (device, window), sequence_id in zip(step, sequence_ids):
                offset = 0
                for length, row, start in window.pieces:
                    rows.append(
                        (
                            doc_ids[row],
                            start,
                            length,
                            lengths[row],
                            sequence_id,
                            offset,
                            size,
                            step_id,
                            device,
                        )
                    )
                    ids.append(
                        pool.ids[
                            doc_offsets[row] + start : doc_offsets[row] + start + length
                        ]
                    )
                    offset += length
        if rows:
            columns = dict(zip(_NUMERIC_COLUMNS, np.array(rows, np.int64).T))
            yield pa.record_batch(
                columns
                | {
                    "ids": to_binary_array(
                        np.concatenate(ids), sizes_to_offsets(columns["length"])
                    )
                }
            )
