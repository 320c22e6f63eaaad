"""Read and write token ids as compressed binary files with random access by document."""

import io
import re
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain, product
from string import ascii_letters, whitespace
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from storelens.llm import part_files
from storelens.llm.rows import sanitize_text
from storelens.llm.seekable import (
    CorruptTokenFileError,
    TokenFileReader,
    TokenFileWriter,
)
from storelens.llm.word_cache import TOKEN_IDS_TYPE, WordCache, read_tokenizer_file
from storelens.llm.workers import map_batches, records, iter_text_slices
from storelens.operators.ranking import running_totals

MANIFEST_SCHEMA = (
    "path string, documents long, tokens long, first_doc_id long, last_doc_id long"
)

_LETTERS = ascii_letters + "".join(filter(str.isalpha, map(chr, range(0xC0, 0x100))))
_PLAIN_WORD = re.compile(f"[{whitespace}]?([{_LETTERS}]+)")
_PUNCTUATION = ".,;:!?"


@dataclass(frozen=True)
class FileLayout:
    """Output file settings.

    Files roll over at ``max_tokens`` or ``max_documents``, which bounds the seek table size.
    """

    max_tokens: int = 1 << 28
    max_documents: int = 1 << 20
    compression_level: int = 1


class Encoder:
    """Wrapper for a ``tokenizers`` tokenizer that adds no truncation, padding or special tokens.

    If the tokenizer encodes words independently, each distinct word is encoded once and cached.
    Otherwise, each text is passed to the tokenizer in full.
    """

    def __init__(self, definition: bytes) -> None:
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._spelling = {
            ord(letter): self._as_model_sees(letter) for letter in _LETTERS
        }
        self.largest_id = max(self._tokenizer.get_vocab().values())
        self._cache = (
            WordCache(self._encode_word, self._partings()) if self._by_word() else None
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._cache is None:
            return pa.array(map(self._encode_whole, texts.to_pylist()), TOKEN_IDS_TYPE)
        return self._cache.encode(texts.cast(pa.binary()).to_pylist())

    def _encode_whole(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _as_model_sees(self, letter: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(letter) if normalizer else letter
        return (
            "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(text))
            if pre_tokenizer
            else text
        )

    def _encode_word(self, word: str) -> list[int]:
        """Encode a word, bypassing the costly normalizer and pre-tokenizer for plain letters."""
        if match := _PLAIN_WORD.fullmatch(word):
            return [
                token.id
                for token in self._model.tokenize(match[1].translate(self._spelling))
            ]
        return self._encode_whole(word)

    def _by_word(self) -> bool:
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        if any(
            _PLAIN_WORD.fullmatch(token) or {*token} & {*whitespace + _PUNCTUATION}
            for token in added_tokens
        ):
            return False
        ids = self._encode_word(_LETTERS)
        return bool(getattr(self._model, "end_of_word_suffix", None)) and all(
            self._encode_whole(f"{_LETTERS}{punctuation}{space}{_LETTERS}")
            == ids + self._encode_whole(punctuation) + ids
            for punctuation, space in product(["", *_PUNCTUATION], whitespace)
        )

    @staticmethod
    def _partings() -> np.ndarray:
        can_split = np.zeros((256, 256), bool)
        can_split[:, [*whitespace.encode()]] = True
        can_split[np.ix_([*ascii_letters.encode()], [*_PUNCTUATION.encode()])] = True
        return can_split


@lru_cache(maxsize=1)
def _get_encoder(definition: bytes) -> Encoder:
    return Encoder(definition)


def _encode_batches(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, end_id: int
) -> Iterator[tuple[int | None, np.ndarray]]:
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            ids = encoder.encode(batch["text"][row_slice])
            values = ids.values.to_numpy()
            offsets = ids.offsets.to_pylist()
            for doc_id, start, end in zip(
                batch["doc_id"][row_slice].to_pylist(), offsets, offsets[1:]
            ):
                yield doc_id, np.append(values[start:end], end_id)


def _write_partition(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    tokenizer: bytes,
    end_id: int,
    layout: FileLayout,
) -> Iterator[dict[str, Any]]:
    encoder = _get_encoder(tokenizer)
    bytes_per_token = 2 if max(encoder.largest_id, end_id) < 1 << 16 else 4
    documents = _encode_batches(batches, encoder, end_id)
    for first_doc, path in zip(
        documents, part_files.generate_part_paths(folder, ".tokens.zst")
    ):
        with part_files.create_file(path) as stream:
            writer = TokenFileWriter(stream, bytes_per_token, layout.compression_level)
            for doc_id, tokens in chain([first_doc], documents):
                writer.add(doc_id, tokens)
                if (
                    writer.tokens >= layout.max_tokens
                    or writer.documents >= layout.max_documents
                ):
                    break
            writer.finish()
        counts = {"documents": writer.documents, "tokens": writer.tokens}
        yield {
            "path": path,
            **counts,
            "first_doc_id": first_doc[0],
            "last_doc_id": doc_id,
        }


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    layout: FileLayout = FileLayout(),
) -> DataFrame:
    """Encode each ``text``, append ``end_id``, and write the ids in ascending ``doc_id`` order.

    The order holds across files sorted by name. Returns the stored manifest (``MANIFEST_SCHEMA``).

    A null or empty text is written as just ``end_id``. Null document ids sort first, ties are
    broken by a hash of the text, and duplicate rows are all written. Long texts are never
    truncated, other columns are ignored, and empty input produces no token files.
    """
    folder = part_files.prepare_folder(docs.sparkSession, folder)
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    sort_keys = "doc_id", F.xxhash64("text")
    sorted_df = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    write_kwargs = {
        "tokenizer": read_tokenizer_file(tokenizer_file),
        "end_id": end_id,
        "layout": layout,
    }
    write_fn = partial(_write_partition, folder=folder, **write_kwargs)
    return part_files.write_with_manifest(
        map_batches(sorted_df, write_fn, MANIFEST_SCHEMA), folder
    )


def _may_contain_ids(file_entry: dict[str, Any], doc_ids: np.ndarray) -> bool:
    first_id = file_entry["first_doc_id"]
    last_id = file_entry["last_doc_id"]
    start_index = 0 if first_id is None else doc_ids.searchsorted(first_id)
    return (
        last_id is not None
        and doc_ids.searchsorted(last_id, side="right") > start_index
    )


def _read_partition(
    batches: Iterator[pa.RecordBatch], doc_ids: np.ndarray | None, packed: bool
) -> Iterator[dict[str, Any]]:
    buffer_size = 1 << 22 if doc_ids is None else io.DEFAULT_BUFFER_SIZE
    for file_entry in records(batches):
        if doc_ids is not None and not _may_contain_ids(file_entry, doc_ids):
            continue
        base_offset = file_entry["tokens_through"] - file_entry["tokens"]
        with io.BufferedReader(
            part_files.open_file(file_entry["path"]), buffer_size
        ) as stream:
            try:
                for doc_id, start, tokens in TokenFileReader(stream).documents(doc_ids):
                    ids = (
                        tokens.astype("<u4").tobytes()
                        if packed
                        else tokens.astype(np.int32)
                    )
                    metadata = {"doc_id": doc_id, "start": base_offset + start}
                    yield {**metadata, "n_tokens": len(tokens), "ids": ids}
            except CorruptTokenFileError as error:
                raise CorruptTokenFileError(f"{file_entry['path']}: {error}") from error


def read_token_files(
    manifest: DataFrame, doc_ids: Collection[int] | None = None, packed: bool = False
) -> DataFrame:
    """Read ``(doc_id, start, n_tokens, ids)`` for all documents, or only those in ``doc_ids``.

    ``start`` is the document's global token offset. ``ids`` is an array or, if ``packed``, a binary
    value of little-endian unsigned 32-bit integers. Only the required files and frames are read,
    and each frame's checksum is verified. A document id that was never written produces no row.
    """
    sorted_doc_ids = None if doc_ids is None else np.array(sorted(doc_ids), np.int64)
    files = running_totals(manifest, ["path"], tokens_through=F.col("tokens"))
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    read_fn = partial(_read_partition, doc_ids=sorted_doc_ids, packed=packed)
    return map_batches(part_files.repartition_by_file(files), read_fn, schema)
