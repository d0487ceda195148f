import io
import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from flatledger.llm import tokens
from flatledger.llm.queries import END_ID, WORD_TOKENIZER, shard_tokens, word_encoder
from flatledger.llm.token_shards import write_token_shards
from flatledger.llm.tokens import (
    DocumentEncoder,
    EncodedBatch,
    pack_ids,
    tokenizer_file,
)
from flatledger.llm.wavelet import WaveletMatrix, write_matrix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    random_text,
)


def build_shard_file(ids, **options) -> io.BytesIO:
    file = io.BytesIO()
    write_matrix(
        file,
        EncodedBatch(np.array([7]), np.array(ids, "<u4"), np.array([0, len(ids)])),
        **options,
    )
    file.seek(0)
    return file


@settings(deadline=None, max_examples=40)
@given(
    st.lists(st.integers(0, 6) | st.integers(0, 70_000), min_size=1, max_size=90),
    st.sampled_from([8, 16, 1024]),
)
def test_wavelet_matrix_queries_match_list_operations(ids, block_bits):
    matrix = WaveletMatrix(build_shard_file(ids, block_bits=block_bits))
    assert matrix.all_tokens().tolist() == ids
    assert [matrix.token_at(position) for position in range(len(ids))] == ids
    for token in {*ids[:8], 99_999}:
        assert matrix.count(token) == ids.count(token)
        assert matrix.count(token, len(ids) // 3, len(ids) // 2) == ids[
            len(ids) // 3 : len(ids) // 2
        ].count(token)
        assert matrix.occurrences(token).tolist() == [
            position for position, value in enumerate(ids) if value == token
        ]


@pytest.mark.parametrize("n_symbols", [255, 256, 257, 65_536, 70_000])
def test_alphabet_sizes_at_bit_width_boundaries(n_symbols):
    ids = np.random.default_rng(0).permutation(n_symbols)
    assert np.array_equal(WaveletMatrix(build_shard_file(ids)).all_tokens(), ids)


def test_shard_file_is_compressed_and_corruption_is_detected():
    ids = np.random.default_rng(0).zipf(1.5, 200_000) % 49_000
    content = build_shard_file(ids).getvalue()
    assert len(content) < len(ids)
    # Simulate corruption by zeroing the trailing bytes.
    with pytest.raises(zstandard.ZstdError):
        WaveletMatrix(io.BytesIO(content[:-9] + bytes(9))).all_tokens()


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_per_word_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 10)
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        random_text(seed, 300) for seed in range(5)
    ]
    rng = random.Random(0)
    characters = [*map(chr, range(0x600)), "ᄀ", "ᅡ", "<|endoftext|>", "'s", "'ll"]
    texts.append(" ".join(f"{c} Ab{c} {c}b. a{c}b" for c in characters))
    texts.append("".join(rng.choices([*characters, *" .,'<=aeΣ" * 150], k=200_000)))
    batches = [
        pa.record_batch({"doc_id": [doc_id], "text": [text]})
        for doc_id, text in enumerate(texts)
    ]
    groups = DocumentEncoder(tokenizer_file(name), END_ID).in_groups(iter(batches), 500)
    actual = [
        part.tolist()
        for group in groups
        for part in np.split(group.ids, group.bounds[1:-1])
    ]
    assert actual == reference_token_ids(texts, name)


def test_edge_case_rows_are_stored_in_order_and_searchable(
    spark, tmp_path, small_tasks
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (-5, random_text(1, 60_000)),
        (40, "twice"),
        (40, "twice"),
        (40, "and more"),
    ]
    df = documents(spark, [*reversed(rows), (None, "no id")]).selectExpr(
        "*", "'mine' as start", "0 as ids"
    )
    shards = write_token_shards(
        df, str(tmp_path / "my shards"), word_encoder(), shard_tokens=50
    )

    rows.sort(key=lambda row: (row[0], row[1] or ""))
    encoded = reference_token_ids([text for _, text in rows])
    starts = accumulate(map(len, encoded), initial=0)
    expected = [
        (row[0], start, len(ids), pack_ids(ids))
        for row, ids, start in zip(rows, encoded, starts)
    ]
    assert sorted(map(tuple, shards.documents().collect())) == expected

    stream = [token for ids in encoded for token in ids]
    query_tokens = [END_ID, stream[0], 49_000]
    assert dict(shards.count(query_tokens).collect()) == {
        token: stream.count(token) for token in query_tokens
    }
    end_occurrences = [
        (start + n - 1, doc_id, n - 1) for doc_id, start, n, _ in expected
    ]
    assert sorted(shards.occurrences(END_ID).collect()) == end_occurrences
    valid_positions = [0, 70_000, len(stream) - 3]
    assert dict(shards.tokens_at([-1, *valid_positions, len(stream)]).collect()) == {
        pos: stream[pos] for pos in valid_positions
    }
    with pytest.raises(FileExistsError):
        write_token_shards(df, shards.folder, word_encoder())


@pytest.mark.parametrize("n_texts", [1, 600])
def test_skewed_doc_id_is_split_across_tasks(spark, tmp_path, small_tasks, n_texts):
    rows = [
        (1, "before"),
        *((7, f"{random_text(2, 20)} {n % n_texts}") for n in range(600)),
        (9, "after"),
    ]
    shards = write_token_shards(documents(spark, rows), str(tmp_path), word_encoder())
    assert max(shard.n_documents for shard in shards.manifest.collect()) < 450

    stored = shards.documents().orderBy("start").collect()
    assert [row.doc_id for row in stored] == [doc_id for doc_id, _ in rows]
    assert [row.start for row in stored] == list(
        accumulate((row.n_tokens for row in stored[:-1]), initial=0)
    )
    assert sorted(row.ids for row in stored) == sorted(
        map(pack_ids, reference_token_ids([text for _, text in rows]))
    )


def test_empty_input(spark, tmp_path):
    assert (
        write_token_shards(documents(spark, []), str(tmp_path), word_encoder())
        .documents()
        .collect()
        == []
    )


def test_sample_checksums_match_reference(spark, sample):
    columns = pq.read_table(f"{sample}/documents.parquet").sort_by("doc_id").to_pydict()
    encoded = reference_token_ids(columns["text"])
    starts = accumulate(map(len, encoded), initial=0)
    expected = zip(
        columns["doc_id"],
        starts,
        map(len, encoded),
        (zlib.crc32(pack_ids(ids)) for ids in encoded),
    )
    assert sorted(shard_tokens(spark, sample).collect()) == list(expected)
