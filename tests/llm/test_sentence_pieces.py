"""Tests comparing streaming Viterbi with sentencepiece. The small models are synthetic."""

import random
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from storelens.llm.queries import PIECE_MODEL, piece_ids
from storelens.llm.sentence_pieces import PieceModel, decode_pieces, encode_pieces
from storelens.llm.word_cache import read_tokenizer_file
from tests.comparing import sorted_tuples
from tests.llm.texts import random_text, read_table_rows

UNIGRAM, BPE, BY_WORD = 1, 2, 3


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_proto=read_tokenizer_file(PIECE_MODEL))


@pytest.fixture(scope="module")
def model():
    return PieceModel(read_tokenizer_file(PIECE_MODEL))


def make_model_file(scores, model_type, symbols=()):
    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    unknown_piece = encode_field(1, encode_field(1, b"<unk>") + b"\x18\x02")
    pieces = [
        encode_field(
            1, encode_field(1, piece.encode()) + b"\x15" + struct.pack("<f", score)
        )
        for piece, score in scores.items()
    ]
    pieces += [
        encode_field(1, encode_field(1, symbol.encode()) + b"\x18\x04")
        for symbol in symbols
    ]
    return b"".join(
        [unknown_piece, *pieces, encode_field(2, bytes([0x18, model_type]))]
    )


def test_query_token_ids_match_sentencepiece(spark, sample_dir, library):
    rows = read_table_rows(sample_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, ids := library.encode(text), len(ids), True) for doc_id, text in rows
    ]
    assert sorted_tuples(piece_ids(spark, sample_dir)) == sorted(expected)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.text("aehnt  .=-\r\n▁", max_size=90), min_size=1, max_size=4
    )
)
def test_encode_and_decode_match_sentencepiece_for_arbitrary_text(
    model, library, texts
):
    ids = model.encode(pa.array(texts))
    assert ids.to_pylist() == library.encode(texts)
    assert model.decode(ids).to_pylist() == [
        library.decode(row) for row in ids.to_pylist()
    ]


@pytest.mark.parametrize("model_type", [UNIGRAM, BPE])
def test_encoding_with_random_vocabularies_matches_sentencepiece(model_type):
    rng = random.Random(model_type)
    for _ in range(40):
        pieces = [
            *"ab▁",
            *("".join(rng.choices("ab", k=rng.randint(2, 5))) for _ in range(25)),
        ]
        model_proto = make_model_file(
            {piece: -rng.randrange(1, 64) / 8 for piece in pieces}, model_type
        )
        texts = ["".join(rng.choices("ab ", [20, 20, 1], k=150)), "a" * 101, "abxab"]
        expected = SentencePieceProcessor(model_proto=model_proto).encode(texts)
        assert PieceModel(model_proto).encode(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize("model_type", [UNIGRAM, BPE])
def test_consecutive_unknown_characters_collapse_to_one_id_within_each_text(model_type):
    model_proto = make_model_file(
        {"a": -1.0, "b": -2.0, "ab": -1.5, "▁": -3.0}, model_type
    )
    reference = SentencePieceProcessor(model_proto=model_proto)
    model = PieceModel(model_proto)
    for texts in (["axyzb", "xx", "", "x", "x x", "ab霧霧"], [""]):
        assert model.encode(pa.array(texts)).to_pylist() == reference.encode(texts)


@pytest.mark.parametrize("model_type", [UNIGRAM, BPE])
def test_encoding_with_user_defined_symbols_matches_sentencepiece(model_type):
    rng = random.Random(model_type)
    symbols = ["<t>", "<t>>", "aba", "(é|"]
    for _ in range(40):
        pieces = [
            *"ab▁<>",
            *("".join(rng.choices("ab<", k=2 + n % 3)) for n in range(25)),
        ]
        scores = {
            piece: -rng.uniform(0.1, 8) for piece in pieces if piece not in symbols
        }
        model_proto = make_model_file(scores, model_type, symbols)
        texts = [
            "".join(rng.choices([*"aabb <>t", *symbols], k=100)),
            "<t>",
            "<t><t>>>",
        ]
        expected = SentencePieceProcessor(model_proto=model_proto).encode(texts)
        assert PieceModel(model_proto).encode(pa.array(texts)).to_pylist() == expected


def test_segmenter_streams_pieces_with_bounded_lookahead(model):
    text = random_text(1, 3000).replace(" ", "")
    consumed_chars = []
    emitted_length = 0

    def stream_characters():
        for character in text:
            consumed_chars.append(character)
            yield character

    for piece in model.segmenter.segment(stream_characters()):
        assert len(consumed_chars) - emitted_length <= 64
        emitted_length += len(piece)
    assert emitted_length == len(text)


def test_rejects_unsupported_model_type():
    with pytest.raises(ValueError, match="unigram or BPE"):
        PieceModel(make_model_file({"a": -1.0}, BY_WORD))


def test_edge_case_rows_round_trip(odd_docs, library):
    encoded_df = encode_pieces(odd_docs.withColumn("ids", F.lit("stale")), PIECE_MODEL)
    decoded_rows = decode_pieces(
        encoded_df.withColumnRenamed("text", "original"), PIECE_MODEL
    ).collect()
    assert len(decoded_rows) == odd_docs.count()
    for row in decoded_rows:
        assert (
            row.text == (row.original or "") and row.round_trip and row.key == "extra"
        )
        assert row.ids == library.encode(row.text)


def test_edge_case_ids_decode_and_whitespace_marker_fails_round_trip(frame):
    ids_df = frame(
        [(1, None), (2, []), (3, [1, 272, None, 2]), (4, [258])],
        "n int, ids array<int>",
    )
    texts = sorted_tuples(decode_pieces(ids_df, PIECE_MODEL), "n", "text")
    assert texts == [(1, None), (2, ""), (3, "the"), (4, "�")]
    assert (
        not encode_pieces(frame([("a▁b",)], "text string"), PIECE_MODEL)
        .first()
        .round_trip
    )


def test_empty_input_returns_no_rows(no_docs):
    assert (
        decode_pieces(encode_pieces(no_docs, PIECE_MODEL), PIECE_MODEL).collect() == []
    )
