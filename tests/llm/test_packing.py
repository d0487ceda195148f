import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flatledger.llm.packing import (
    PackingConfig,
    assemble_sequences,
    balance_steps,
    fill_tiers,
    pack_documents,
)
from flatledger.llm.queries import packed_pieces, word_encoder
from flatledger.llm.tokens import pack_ids
from flatledger.session import full_parallelism
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    random_text,
)


def group_pieces(pieces, key_col: str, order_col: str) -> dict:
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[order_col]):
        groups[piece[key_col]].append(piece)
    return groups


def assert_contiguous(pieces, offset_col: str) -> int:
    ends = np.cumsum([piece.length for piece in pieces]).tolist()
    assert [piece[offset_col] for piece in pieces] == [0, *ends[:-1]]
    return ends[-1]


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 150), max_size=60),
    st.sampled_from([(64,), (4, 16, 64), (5, 7, 50)]),
    st.integers(0, 3),
)
def test_every_token_is_placed_once_and_windows_are_full(lengths, tiers, slack):
    placed, n_unfilled = Counter(), 0
    for size, windows in fill_tiers(lengths, PackingConfig(tiers, slack=slack)):
        for window in windows:
            assert (
                0
                < sum(piece.length for piece in window.pieces)
                == size - window.gap
                <= size
            )
            n_unfilled += window.gap > (slack if size == tiers[-1] else 0)
            placed.update(
                (document, start + i)
                for length, document, start in window.pieces
                for i in range(length)
            )
    assert placed == Counter(
        (document, i) for document, n in enumerate(lengths) for i in range(n)
    )
    assert n_unfilled <= 1


def test_documents_are_assigned_to_their_tier_unless_they_fill_a_longer_window():
    tiers = dict(fill_tiers([50, 14, 16, 9, 7, 4], PackingConfig((4, 16, 64), slack=0)))
    lengths = {
        size: [[piece.length for piece in window.pieces] for window in tiers[size]]
        for size in tiers
    }
    assert lengths == {64: [[50, 14]], 16: [[16], [9, 7]], 4: [[4]]}


def test_attention_cost_is_balanced_across_devices():
    lengths = np.random.default_rng(0).integers(20, 512, 4000).tolist()
    _, windows = next(fill_tiers(lengths, PackingConfig((512,))))
    for step in list(balance_steps(windows, per_device=4, devices=8))[:-2]:
        costs = np.bincount(
            [device for device, _ in step],
            [window.attention_cost() for _, window in step],
        )
        assert Counter(device for device, _ in step) == dict.fromkeys(range(8), 4)
        assert costs.max() < 1.05 * costs.min()


def test_edge_case_rows_round_trip_regardless_of_partitioning(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(0, 50_000),
        *[random_text(1, 40)] * 3,
        *(random_text(seed, seed * 9) for seed in range(40)),
    ]
    df = documents(spark, [*enumerate(texts), (None, "no id")]).selectExpr(
        "*", "'mine' as ids", "1 as offset"
    )
    packed_df = pack_documents(df, word_encoder(), pool_bytes=100_000)
    pieces = packed_df.collect()
    by_document = group_pieces(pieces, "doc_id", "start")
    reassembled = {
        doc_id: b"".join(piece.ids for piece in group)
        for doc_id, group in by_document.items()
    }
    assert reassembled == dict(enumerate(map(pack_ids, reference_token_ids(texts))))
    assert sorted(
        pack_documents(df.repartition(5), word_encoder(), pool_bytes=100_000).collect()
    ) == sorted(pieces)

    by_sequence = group_pieces(pieces, "sequence_id", "offset")
    for sequence in assemble_sequences(packed_df, pad_id=258).collect():
        group = by_sequence.pop(sequence.sequence_id)
        padding = pack_ids(
            [258] * (sequence.window - assert_contiguous(group, "offset"))
        )
        assert sequence.ids == b"".join(piece.ids for piece in group) + padding
        assert sequence.lengths == [piece.length for piece in group]
    assert not by_sequence


def test_task_count_is_bounded_with_many_pools(spark, monkeypatch):
    monkeypatch.setattr("flatledger.llm.packing.MOST_WAVES", 1)
    texts = [random_text(seed, seed * 3) for seed in range(200)]
    packed_df = pack_documents(
        documents(spark, enumerate(texts)), word_encoder(), pool_bytes=20_000
    )
    pieces = packed_df.collect()
    assert len({piece.sequence_id >> 32 for piece in pieces}) == full_parallelism(spark)
    reassembled = {
        doc_id: b"".join(p.ids for p in group)
        for doc_id, group in group_pieces(pieces, "doc_id", "start").items()
    }
    assert reassembled == dict(enumerate(map(pack_ids, reference_token_ids(texts))))
    for group in group_pieces(pieces, "sequence_id", "offset").values():
        assert assert_contiguous(group, "offset") <= group[0].window


def test_duplicate_rows_and_empty_input(spark):
    duplicate_pieces = pack_documents(
        documents(spark, [(1, "a")] * 2), word_encoder()
    ).collect()
    assert [piece.length for piece in duplicate_pieces] == [2, 2]
    assert pack_documents(documents(spark, []), word_encoder()).collect() == []


def test_tiers_must_be_ascending():
    with pytest.raises(ValueError):
        PackingConfig((512, 128))


def test_sample_is_fully_packed_with_little_padding(spark, sample):
    columns = pq.read_table(f"{sample}/documents.parquet").to_pydict()
    pieces = packed_pieces(spark, sample).collect()
    by_document = group_pieces(pieces, "doc_id", "start")
    n_oversplit_docs = 0
    for doc_id, ids in zip(columns["doc_id"], reference_token_ids(columns["text"])):
        group = by_document[doc_id]
        assert assert_contiguous(group, "start") == group[0].doc_tokens == len(ids)
        assert all(
            piece.ids_crc32 == zlib.crc32(pack_ids(ids[piece.start :][: piece.length]))
            for piece in group
        )
        n_oversplit_docs += len(group) > -(-len(ids) // 2048)
    sequences = group_pieces(pieces, "sequence_id", "offset").values()
    padding = sum(
        group[0].window - assert_contiguous(group, "offset") for group in sequences
    )
    assert 0 <= padding < 0.002 * sum(piece.length for piece in pieces)
    lengths = [assert_contiguous(group, "offset") for group in sequences]
    assert sum(2048 - n for n in lengths if n.bit_count() > 1) < 0.005 * sum(lengths)
    assert {piece.window for piece in pieces} == set(PackingConfig().tiers)
    assert n_oversplit_docs < 0.1 * len(by_document)
