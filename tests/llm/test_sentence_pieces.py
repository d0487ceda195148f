from struct import pack, unpack

import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from flatledger.llm.queries import PIECE_MODEL, sentence_piece_ids
from flatledger.llm.sentence_pieces import Segmenter, decode_pieces, encode_pieces
from flatledger.llm.tokens import pack_ids, tokenizer_file
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text

# When appended to a serialized model, this protobuf field sets the trainer's model type to unigram.
UNIGRAM_MODEL_TYPE_PROTO = bytes([0x12, 0x02, 0x18, 0x01])

word_lists = st.lists(
    st.text("aeinthrs.=-éж漢😀𝔘\n7", min_size=1, max_size=24), max_size=30, unique=True
)


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=tokenizer_file(PIECE_MODEL))


def to_unigram_model(library: SentencePieceProcessor) -> SentencePieceProcessor:
    """Convert to a unigram model, raising the -1e9 whitespace scores so SentencePiece's float32 sums keep precision."""
    patched_proto = library.serialized_model_proto().replace(
        pack("<f", -1e9), pack("<f", -40_000)
    )
    return SentencePieceProcessor(model_proto=patched_proto + UNIGRAM_MODEL_TYPE_PROTO)


@pytest.fixture(scope="module", params=["bpe", "unigram"])
def model(request, library) -> tuple[SentencePieceProcessor, Segmenter]:
    processor = to_unigram_model(library) if request.param == "unigram" else library
    return processor, Segmenter(processor)


@settings(deadline=None)
@given(word_lists)
@example(["arten"])
def test_segmenter_matches_sentencepiece(model, words):
    processor, segmenter = model
    expected = {f" {word}": pack_ids(processor.encode(word)) for word in words}
    assert dict(segmenter.segment(list(expected))) == expected


def test_unigram_segmentation_has_the_highest_score(library):
    processor = SentencePieceProcessor(
        model_proto=library.serialized_model_proto() + UNIGRAM_MODEL_TYPE_PROTO
    )

    def segmentation_scores(word: str) -> list[float]:
        splits = [
            (processor.piece_to_id(word[:end]), word[end:])
            for end in range(1, len(word) + 1)
        ]
        scored_splits = [
            (processor.get_score(piece_id), suffix)
            for piece_id, suffix in splits
            if piece_id != processor.unk_id()
        ]
        return (
            [
                score + suffix_score
                for score, suffix in scored_splits
                for suffix_score in segmentation_scores(suffix)
            ]
            if word
            else [0.0]
        )

    for word, packed in Segmenter(processor).segment(
        [f" {word}" for word in ["arten", *random_text(0, 200).split()]]
    ):
        ids = unpack(f"<{len(packed) // 4}I", packed)
        assert sum(map(processor.get_score, ids)) == max(
            segmentation_scores(word.replace(" ", "▁"))
        )


def test_shared_prefix_is_scored_once(library):
    segmenter = Segmenter(library)
    scored_prefixes = []
    original_best_step = segmenter._best_step
    segmenter._best_step = lambda word, end, path: scored_prefixes.append(
        word[:end]
    ) or original_best_step(word, end, path)
    words = [" testing", " toast", " test", " tested", " testings"]
    assert len(list(segmenter.segment(words))) == 5
    assert sorted(scored_prefixes) == sorted(
        {word[: end + 1] for word in words for end in range(len(word))}
    )


def test_edge_case_rows_match_sentencepiece_and_round_trip(spark, library):
    texts = [
        *EDGE_CASE_TEXTS,
        " ",
        " " * 41 + "a" + " " * 19,
        "=" * 77,
        random_text(0, 400_000),
        "same",
        "same",
        "a ▁b",
    ]
    df = documents(spark, [(None, text) for text in texts]).selectExpr(
        "*", "'mine' as ids", "1 as decoded"
    )
    path = tokenizer_file(PIECE_MODEL)
    actual = decode_pieces(encode_pieces(df, path), path).collect()
    assert [row.ids for row in actual] == [library.encode(text or "") for text in texts]
    assert [row.decoded for row in actual] == [
        (text or "").replace("▁", " ") for text in texts
    ]
    assert [row.round_trip for row in actual] == [
        "▁" not in (text or "") for text in texts
    ]
    assert decode_pieces(encode_pieces(df.limit(0), path), path).collect() == []


def test_decode_handles_invalid_ids(spark, library):
    hello_ids = library.encode("hello")
    lead_byte_id = library.piece_to_id("<0xC3>")
    rows = [
        (None,),
        ([],),
        ([1, *hello_ids, 2],),
        ([*hello_ids, None, -1, 10**6],),
        ([lead_byte_id],),
    ]
    actual = decode_pieces(
        spark.createDataFrame(rows, "ids array<int>"), tokenizer_file(PIECE_MODEL)
    ).collect()
    assert [row.decoded for row in actual] == [
        "",
        "",
        "hello",
        "hello" + " ⁇ " * 3,
        "�",
    ]


def test_sample_matches_sentencepiece(spark, sample, library):
    columns = pq.read_table(f"{sample}/documents.parquet").sort_by("doc_id").to_pydict()
    expected = [
        (doc_id, len(ids), True, ids)
        for doc_id, ids in zip(columns["doc_id"], library.encode(columns["text"]))
    ]
    assert sorted(sentence_piece_ids(spark, sample).collect()) == expected
