"""Word-level token id cache for tokenizers whose tokens never cross word boundaries."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TOKEN_IDS_TYPE = pa.list_(pa.int32())
_WORD_BATCH_SIZE = 2000


def read_tokenizer_file(file: str) -> bytes:
    """Read a tokenizer file, falling back to ``$TOKENIZER_DIR`` if the path does not exist."""
    path = Path(file)
    return (
        path if path.exists() else Path(os.environ["TOKENIZER_DIR"], file)
    ).read_bytes()


class WordCache:
    """Split texts into words and cache each word's token ids, up to ``max_bytes``.

    ``boundary_mask[a, b]`` is true if no token spans byte ``a`` followed by byte ``b``. When the
    cache is full, the newer half is evicted because frequent words tend to be seen first.
    """

    def __init__(
        self,
        encode_fn: Callable[[str], list[int]],
        boundary_mask: np.ndarray,
        max_bytes: int = 24 << 20,
    ) -> None:
        self._encode = encode_fn
        self._parts_at = boundary_mask
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], TOKEN_IDS_TYPE)

    def encode(self, texts: list[bytes]) -> pa.ListArray:
        text_offsets = np.cumsum([0, *map(len, texts)])
        content = np.frombuffer(b"".join(texts), np.uint8)
        is_word_start = np.zeros(len(content) + 1, bool)
        is_word_start[1:-1] = self._parts_at.ravel()[
            content[:-1].astype(np.uint16) << 8 | content[1:]
        ]
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start).astype(np.int32)

        words = pa.StringArray.from_buffers(
            len(word_offsets) - 1, *map(pa.py_buffer, (word_offsets, content))
        )
        dict_encoded = words.dictionary_encode()
        ids_per_word = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        token_offsets = ids_per_word.offsets.take(
            word_offsets.searchsorted(text_offsets)
        )
        return pa.ListArray.from_arrays(token_offsets, ids_per_word.values)

    def _look_up(self, unique_words: pa.Array) -> pa.ListArray:
        input_indices = pc.index_in(self._words, unique_words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(unique_words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )

        misses = unique_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        batches = (
            misses.slice(start, _WORD_BATCH_SIZE)
            for start in range(0, len(misses), _WORD_BATCH_SIZE)
        )
        encoded = [
            pa.array(map(self._encode, batch.to_numpy(False)), TOKEN_IDS_TYPE)
            for batch in batches
        ]
        self._words = pa.concat_arrays([self._words, misses])
        self._ids = pa.concat_arrays([self._ids, *encoded])
        token_ids = self._ids.take(cache_indices)

        while (
            len(self._words) and self._words.nbytes + self._ids.nbytes > self._max_bytes
        ):
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        return token_ids
