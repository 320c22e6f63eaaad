"""Encode text to SentencePiece token ids and decode token ids back to text.

Both operations run in a single pass without a shuffle. The ``sentencepiece`` library provides the
vocabulary and normalisation; segmentation is done by :mod:`storelens.llm.viterbi`.
"""

import re
from collections.abc import Iterator
from functools import lru_cache
from io import BytesIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from storelens.llm.rows import sanitize_text
from storelens.llm.viterbi import Segmenter
from storelens.llm.word_cache import WordCache, read_tokenizer_file
from storelens.llm.workers import batched_text_udf
from storelens.sources.shipping import ship_library

SPACE_MARK = "\u2581"
_DECODE_BATCH_SIZE = 256

# Field numbers and enum values from the SentencePiece model protobuf.
_PIECE_FIELD = 1
_TRAINER_FIELD = 2
_TYPE_FIELD = 3
_UNIGRAM, _BPE = 1, 2
_NORMAL, _USER_DEFINED, _UNUSED = 1, 4, 5
# Unigram score of a user-defined piece, per byte after the first.
_SYMBOL_BONUS = 0.1


def _read_varint(stream: BytesIO) -> int:
    byte = stream.read(1)[0]
    return byte if byte < 0x80 else byte - 0x80 + (_read_varint(stream) << 7)


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    stream = BytesIO(message)
    while stream.tell() < len(message):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        size_or_value = {1: 8, 5: 4}.get(wire_type) or _read_varint(stream)
        yield field_number, stream.read(size_or_value) if wire_type else size_or_value


def _parse_model_types(model_file: bytes) -> tuple[int, list[int]]:
    """Parse the model type and piece types, which the library does not expose."""
    model_type, piece_types = _UNIGRAM, []
    for field_number, payload in _iter_protobuf_fields(model_file):
        if field_number == _PIECE_FIELD:
            piece_types.append(
                dict(_iter_protobuf_fields(payload)).get(_TYPE_FIELD, _NORMAL)
            )
        elif field_number == _TRAINER_FIELD:
            model_type = dict(_iter_protobuf_fields(payload)).get(
                _TYPE_FIELD, model_type
            )
    if model_type not in (_UNIGRAM, _BPE) or _UNUSED in piece_types:
        raise ValueError("need a unigram or BPE model without unused pieces")
    return model_type, piece_types


def _collapse_runs(ids: pa.ListArray, value: int) -> pa.ListArray:
    """Collapse consecutive occurrences of ``value`` into one within each list."""
    values = ids.values.to_numpy()
    offsets = ids.offsets.to_numpy()
    keep_mask = np.ones(len(values) + 1, bool)
    keep_mask[1:-1] = (values[1:] != value) | (values[:-1] != value)
    keep_mask[offsets] = True
    indices = np.flatnonzero(keep_mask)
    return pa.ListArray.from_arrays(
        indices.searchsorted(offsets).astype("i4"), values[indices[:-1]]
    )


class PieceModel:
    """A SentencePiece model that encodes and decodes Arrow arrays."""

    def __init__(self, model_file: bytes) -> None:
        processor = self._library = SentencePieceProcessor(model_proto=model_file)
        self._ids, self._byte_ids, surfaces = {}, {}, []
        for piece_id in range(processor.get_piece_size()):
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
                self._byte_ids[surfaces[-1][0]] = piece_id
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                surfaces.append(piece.replace(SPACE_MARK, " ").encode())
                self._ids[piece] = piece_id
        self._surfaces = pa.array(surfaces, pa.binary())
        self._added_prefix = " " * processor.normalize("a").startswith(SPACE_MARK)

        scores = {
            piece: processor.get_score(piece_id)
            for piece, piece_id in self._ids.items()
        }
        model_type, types = _parse_model_types(model_file)
        symbols = [
            piece
            for piece, piece_id in self._ids.items()
            if types[piece_id] == _USER_DEFINED
        ]
        # Unigram models score user-defined pieces highest. BPE splits them out before merging.
        scores |= {
            symbol: _SYMBOL_BONUS * (len(symbol.encode()) - 1) for symbol in symbols
        }
        symbol_pattern = "|".join(
            map(re.escape, sorted(symbols, key=len, reverse=True))
        )
        self._symbol = (
            re.compile(f"({symbol_pattern})")
            if symbols and model_type == _BPE
            else None
        )
        self.segmenter = Segmenter(scores, model_type == _BPE)

        # A character boundary is a safe split point if no piece contains the byte pair spanning it.
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        for piece in map(str.encode, self._ids):
            can_split[list(piece[:-1]), list(piece[1:])] = False
        self._cache = WordCache(self._encode_word, can_split)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        normalize = self._library.normalize
        ids = self._cache.encode(
            [normalize(text).encode() for text in texts.to_pylist()]
        )
        return ids if self._byte_ids else _collapse_runs(ids, self._library.unk_id())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        surfaces = self._surfaces.take(ids.flatten()).fill_null(b"")
        offsets = np.cumsum(
            [0, *ids.value_lengths().fill_null(0).to_pylist()], dtype=np.int32
        )
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, surfaces), b""
        ).to_pylist()
        texts = [
            text.decode(errors="replace").removeprefix(self._added_prefix)
            for text in joined
        ]
        return pc.if_else(ids.is_valid(), pa.array(texts, pa.string()), None)

    def _around_symbols(self, word: str) -> Iterator[str]:
        for index, part in enumerate(self._symbol.split(word)):
            yield from [part] if index % 2 else self.segmenter.segment(part)

    def _encode_word(self, word: str) -> list[int]:
        ids = []
        for piece in (
            self._around_symbols(word) if self._symbol else self.segmenter.segment(word)
        ):
            if piece in self._ids:
                ids.append(self._ids[piece])
            elif self._byte_ids:
                ids += [self._byte_ids[byte] for byte in piece.encode()]
            else:
                ids.append(self._library.unk_id())
        return ids


@lru_cache(maxsize=1)
def _model(model_file: bytes) -> PieceModel:
    return PieceModel(model_file)


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Tokenize ``text`` and add the ``ids``, ``n_tokens`` and ``round_trip`` columns.

    ``round_trip`` is true if decoding reproduces the text. It is false if normalisation changes
    the text, if the text contains the space mark itself, or if a model without byte fallback maps
    a run of unknown characters to a single unknown id. Ties between equally scored segmentations
    are broken in favour of the longer last piece.

    All rows are preserved, including duplicates. Existing columns are kept unless an output column
    has the same name. Null and empty texts produce no ids, and long texts are never truncated.
    Empty input returns an empty DataFrame.
    """
    model_bytes = read_tokenizer_file(model_file)

    def encode(texts: pa.Array) -> pa.Array:
        model = _model(model_bytes)
        ids = model.encode(texts)
        round_trips = pc.equal(model.decode(ids), texts)
        return pa.StructArray.from_arrays([ids, round_trips], ["ids", "same"])

    encoded = batched_text_udf(
        docs.sparkSession, encode, "ids array<int>, same boolean"
    )(sanitize_text())
    token_count = F.size(encoded["ids"]).cast("long")
    return docs.withColumns(
        {"ids": encoded["ids"], "n_tokens": token_count, "round_trip": encoded["same"]}
    )


def decode_pieces(df: DataFrame, model_file: str) -> DataFrame:
    """Decode ``ids`` into the ``text`` column, preserving all rows and other columns.

    A null array decodes to null. Null and control ids produce no text, invalid UTF-8 bytes become
    U+FFFD, and an out-of-vocabulary id fails the job.
    """
    model_bytes = read_tokenizer_file(model_file)
    ship_library(df.sparkSession)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for start in range(0, len(ids), _DECODE_BATCH_SIZE):
                yield _model(model_bytes).decode(ids.slice(start, _DECODE_BATCH_SIZE))

    return df.withColumn("text", F.arrow_udf(decode, "string")("ids"))
