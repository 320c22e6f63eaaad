"""Tests for seekable token files. The corrupt files are synthetic."""

import io
import struct
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from storelens.llm.queries import WORD_TOKENIZER, stored_token_ids
from storelens.llm.seekable import (
    CorruptTokenFileError,
    TokenFileReader,
    TokenFileWriter,
)
from storelens.llm.token_files import (
    Encoder,
    FileLayout,
    read_token_files,
    write_token_files,
)
from storelens.llm.word_cache import WordCache, read_tokenizer_file
from tests.comparing import sorted_tuples
from tests.llm.texts import EDGE_CASE_TEXTS, edge_case_documents, read_table_rows

TOKENS = {
    doc_id: np.random.default_rng(doc_id).integers(1 << 20, size=500)
    for doc_id in range(20)
}


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_buffer(read_tokenizer_file(WORD_TOKENIZER))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, "byte_bpe_50k.json"])
def encoders(request):
    tokenizer_json = read_tokenizer_file(request.param)
    return Encoder(tokenizer_json), Tokenizer.from_buffer(tokenizer_json)


@pytest.fixture(scope="module")
def content():
    stream = io.BytesIO()
    writer = TokenFileWriter(stream, token_bytes=4, level=1)
    for doc_id, tokens in TOKENS.items():
        writer.add(doc_id, tokens)
    writer.finish()
    return stream.getvalue()


def test_query_token_ids_match_reference_tokenizer(spark, sample_dir, ids_of):
    expected, offset = [], 0
    for doc_id, text in sorted(
        read_table_rows(sample_dir, "documents", "doc_id", "text")
    ):
        ids = ids_of(text)
        expected.append((doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        offset += len(ids)
    assert sorted_tuples(stored_token_ids(spark, sample_dir)) == expected


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text()
        | st.sampled_from([*EDGE_CASE_TEXTS, *"aZÿ'.,!? \n", "'s", "<|ENDOFTEXT|>"])
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoders, parts):
    encoder, tokenizer = encoders
    texts = ["".join(parts), *parts]
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode(pa.array(texts)).to_pylist() == expected


def test_full_cache_recomputes_uncached_words():
    cache_misses = []
    cache = WordCache(
        lambda word: cache_misses.append(word) or [ord(word)],
        np.ones((256, 256), bool),
        100,
    )
    for text in [b"abcdefghijklmnop", b"aaap"]:
        assert cache.encode([text, b""]).to_pylist() == [list(text), []]
    assert "".join(cache_misses) == "abcdefghijklmnopp"


def test_file_is_valid_zstandard_with_standard_seek_table(content):
    payloads = [tokens.astype("<u4").tobytes() for tokens in TOKENS.values()]
    reader = zstandard.ZstdDecompressor().stream_reader(
        content, read_across_frames=True
    )
    assert reader.read() == b"".join(payloads)
    assert struct.unpack("<IBI", content[-9:]) == (21, 0x80, 0x8F92EAB1)
    magic, length, _, size, checksum = struct.unpack_from("<5I", content, -17 - 21 * 12)
    assert (magic, length, size) == (0x184D2A5E, 21 * 12 + 9, 2000)
    assert checksum == xxh64_intdigest(payloads[0]) % 2**32


def test_reads_and_validates_only_requested_frames(content):
    reader = TokenFileReader(io.BytesIO(content[:500] + bytes(4) + content[504:]))
    [(doc_id, offset, tokens)] = reader.documents(np.array([7, 99]))
    assert (doc_id, offset, tokens.tolist()) == (7, 3500, TOKENS[7].tolist())
    with pytest.raises(CorruptTokenFileError, match="frame 0"):
        list(reader.documents())


@pytest.mark.parametrize(
    "from_end", [1, 9, 22, 33, 280], ids=["magic", "count", "sum", "size", "ids"]
)
def test_detects_corrupt_trailing_metadata(content, from_end):
    corrupted = bytearray(content)
    corrupted[-from_end] ^= 1
    with pytest.raises(CorruptTokenFileError):
        list(TokenFileReader(io.BytesIO(corrupted)).documents())


def test_edge_case_rows_round_trip_through_small_files(odd_docs, ids_of, tmp_path):
    layout = FileLayout(max_tokens=1000, max_documents=3)
    manifest_df = write_token_files(odd_docs, str(tmp_path), WORD_TOKENIZER, 2, layout)
    assert max(sorted_tuples(manifest_df, "documents")) == (3,)
    offsets, doc_ids, ids = zip(
        *sorted_tuples(read_token_files(manifest_df), "start", "doc_id", "ids")
    )
    expected = [(doc_id, ids_of(text)) for doc_id, text, _ in edge_case_documents()]
    assert sorted(zip(doc_ids, ids), key=str) == sorted(expected, key=str)
    assert doc_ids == (None, None, *sorted(doc_ids[2:]))
    assert offsets == (0, *accumulate(map(len, ids[:-1])))

    min(tmp_path.glob("*.zst")).write_bytes(b"")
    filtered_df = read_token_files(manifest_df, doc_ids={202, 999})
    assert sorted_tuples(filtered_df, "start", "ids") == list(zip(offsets, ids))[-3:]


def test_empty_input_writes_no_files(no_docs, tmp_path):
    manifest_df = write_token_files(no_docs, str(tmp_path), WORD_TOKENIZER, 2)
    assert manifest_df.collect() == read_token_files(manifest_df).collect() == []
