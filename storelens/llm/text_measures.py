"""Per-document text statistics. Words are delimited by ASCII whitespace."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SYMBOL_PATTERN = "[#*$%&|<>]"


def _flatten_non_blank(parts: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened non-blank parts and the document index of each."""
    values = parts.flatten()
    non_blank = pc.greater(pc.binary_length(pc.ascii_ltrim_whitespace(values)), 0)
    return (
        values.filter(non_blank),
        pc.list_parent_indices(parts).filter(non_blank).to_numpy(),
    )


def _dictionary_encode(values: pa.Array) -> tuple[np.ndarray, int]:
    """Dictionary-encode ``values`` and return the integer codes and an upper bound on them."""
    encoded = values.dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), len(encoded.dictionary) + 1


def _duplicate_line_doc_indices(texts: pa.Array) -> np.ndarray:
    lines, doc_indices = _flatten_non_blank(pc.split_pattern(texts, "\n"))
    codes, radix = _dictionary_encode(lines)
    sorted_keys = np.sort(doc_indices * radix + codes)
    return sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]] // radix


def _repeated_word_doc_indices(words: pa.Array, doc_indices: np.ndarray) -> np.ndarray:
    codes, radix = _dictionary_encode(words)
    starts = np.flatnonzero(doc_indices[:-2] == doc_indices[2:])
    unigram_keys = doc_indices[starts] * radix + codes[starts]
    bigram_keys, _ = _dictionary_encode(
        pa.array(unigram_keys * radix + codes[starts + 1])
    )
    trigram_keys, _ = _dictionary_encode(
        pa.array(bigram_keys * radix + codes[starts + 2])
    )
    repeated_starts = starts[np.bincount(trigram_keys)[trigram_keys] > 1]
    in_repeated_trigram = np.zeros(len(words), bool)
    in_repeated_trigram[repeated_starts[:, None] + np.arange(3)] = True
    return doc_indices[in_repeated_trigram]


def measure_texts(texts: pa.Array) -> pa.StructArray:
    """Compute the ``MEASURES`` for each non-null text.

    In order, these count words, code points in words, markup symbols, non-blank lines that
    duplicate an earlier line, and words in a trigram that occurs more than once in the text.
    """
    words, doc_indices = _flatten_non_blank(pc.ascii_split_whitespace(texts))
    counts = [
        np.bincount(doc_indices, minlength=len(texts)),
        np.bincount(
            doc_indices, pc.utf8_length(words).to_numpy(), minlength=len(texts)
        ),
        pc.count_substring_regex(texts, _SYMBOL_PATTERN).to_numpy(),
        np.bincount(_duplicate_line_doc_indices(texts), minlength=len(texts)),
        np.bincount(
            _repeated_word_doc_indices(words, doc_indices), minlength=len(texts)
        ),
    ]
    return pa.StructArray.from_arrays(
        [count.astype(np.int64) for count in counts], MEASURES
    )
