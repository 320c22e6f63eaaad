"""Detect benchmark contamination in documents, including edited, recased or partly quoted text.

The documents are never shuffled. The benchmark is sent to the executors in blocks of bounded size,
with one scan per block, and each task filters candidates by shared q-grams before aligning them.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.qgrams import SEPARATOR, QGramIndex, normalise_text
from storelens.llm.rows import (
    join_annotations,
    document_key,
    unused_column_name,
    sanitize_text,
)
from storelens.llm.workers import batched_text_udf
from storelens.operators.ranking import running_totals
from storelens.sources.scratch import materialize

_SPAN_FIELDS = ("item", "start", "end", "edits")
_SPANS_TYPE = pa.list_(pa.struct([(name, pa.int64()) for name in _SPAN_FIELDS]))

Items = tuple[tuple[int, str], ...]


@dataclass(frozen=True)
class LeakSearchConfig:
    """Leak detection settings. Lengths ignore case and count punctuation and spacing as one space.

    Items are split into passages of ``passage_chars`` with 50% overlap, so a quotation 1.5 times
    that length always contains one. A passage matches if it occurs with at most ``max_error_rate``
    edits per character. Shorter items are matched whole, and those under ``min_item_chars`` are
    skipped as too short to be distinctive. ``q`` and ``block_chars`` affect only speed and memory.
    """

    passage_chars: int = 64
    max_error_rate: float = 0.1
    min_item_chars: int = 20
    q: int = 8
    block_chars: int = 1_000_000

    def __post_init__(self) -> None:
        sizes = self.passage_chars - 1, self.min_item_chars, self.q, self.block_chars
        if min(sizes) < 1 or not 0 <= self.max_error_rate < 0.5:
            raise ValueError(f"not a usable search: {self}")

    def passages(self, item_text: str) -> list[np.ndarray]:
        codes = normalise_text(item_text.replace(SEPARATOR, " ") + " ")[0][:-1]
        if len(codes) < self.min_item_chars:
            return []
        last_start = max(len(codes) - self.passage_chars, 0)
        starts = [*range(0, last_start, self.passage_chars // 2), last_start]
        return [codes[start : start + self.passage_chars] for start in starts]


@lru_cache(maxsize=1)
def _build_indexes(
    items: Items, search: LeakSearchConfig
) -> list[tuple[QGramIndex, np.ndarray]]:
    """Build q-gram indexes, each paired with the item hashes of its passages.

    Short passages need a smaller q for the q-gram lemma to apply.
    """
    by_gram_length = defaultdict(list)
    for item, text in items:
        for passage in search.passages(text):
            max_edits = int(len(passage) * search.max_error_rate)
            q = min(search.q, len(passage) // (max_edits + 1))
            by_gram_length[q].append((passage, max_edits, item))
    columns = {q: tuple(zip(*entries)) for q, entries in by_gram_length.items()}
    return [
        (QGramIndex(passages, edit_limits, q), np.array(item_hashes))
        for q, (passages, edit_limits, item_hashes) in columns.items()
    ]


def _find_matches(
    texts: list[str], items: Items, search: LeakSearchConfig
) -> Iterator[list[int]]:
    """Yield ``(text index, item, start, end, edits)`` for every match in the concatenated texts."""
    indexes = _build_indexes(items, search)
    padding = SEPARATOR * max((index.reach for index, _ in indexes), default=0)
    codes, offsets = normalise_text(
        padding.join(["", *(text.replace(SEPARATOR, " ") for text in texts), ""])
    )
    lengths = np.array([len(text) for text in texts])
    text_starts = np.cumsum(lengths + len(padding)) - lengths
    for index, item_hashes in indexes:
        for batch in index.search(codes):
            passage_ids, starts, ends, edits = batch.T
            rows = (
                np.searchsorted(
                    text_starts, offsets[(starts + ends) // 2], side="right"
                )
                - 1
            )
            span = (
                np.array([offsets[starts], offsets[ends - 1] + 1]) - text_starts[rows]
            ).clip(0)
            match_cols = [
                rows,
                item_hashes[passage_ids],
                *np.minimum(span, lengths[rows]),
                edits,
            ]
            yield from np.column_stack(match_cols).tolist()


def _find_merged_spans(
    texts: pa.Array, items: Items, search: LeakSearchConfig
) -> pa.Array:
    """Return the matching spans of each text, merging overlapping spans of the same item."""
    spans = [[] for _ in range(len(texts))]
    for row, item, start, end, edits in sorted(
        _find_matches(texts.to_pylist(), items, search)
    ):
        last_span = spans[row][-1] if spans[row] else None
        if last_span and last_span["item"] == item and start <= last_span["end"]:
            last_span.update(
                end=max(end, last_span["end"]), edits=min(edits, last_span["edits"])
            )
        else:
            spans[row].append(dict(zip(_SPAN_FIELDS, (item, start, end, edits))))
    return pa.array(spans, _SPANS_TYPE)


def _scan_documents(
    docs: DataFrame, block: DataFrame, search: LeakSearchConfig
) -> DataFrame:
    items = tuple(sorted(map(tuple, block.select("item", "text").collect())))
    return_type = (
        f"array<struct<{', '.join(f'{name}: long' for name in _SPAN_FIELDS)}>>"
    )
    spans_udf = batched_text_udf(
        docs.sparkSession,
        lambda texts: _find_merged_spans(texts, items, search),
        return_type,
    )
    texts = docs.select(document_key().alias("key"), sanitize_text().alias("text"))
    return materialize(texts.select("key", F.inline(spans_udf(F.col("text")))))


def _find_leak_spans(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig
) -> DataFrame:
    """Return spans by document ``key`` and ``item``, which is the hash of the item's text."""
    texts = benchmark.select(
        F.xxhash64(sanitize_text()).alias("item"), sanitize_text().alias("text")
    )
    with_totals = running_totals(texts.distinct(), ["item"], chars=F.length("text") + 1)
    items = materialize(
        with_totals.withColumn("block", F.floor(F.col("chars") / search.block_chars))
    )
    blocks = sorted(items.agg(F.collect_set("block")).first()[0]) or [0]
    spans, *remaining = [
        _scan_documents(docs, items.filter(F.col("block") == block), search)
        for block in blocks
    ]
    for block_spans in remaining:
        spans = spans.unionByName(block_spans)
    return spans


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return one row per document span that matches a benchmark item; none for clean documents.

    The columns are ``doc_id``, ``item_id``, the span's ``start`` and exclusive ``end`` in code
    points of the original text, and ``edits``, the edit distance of its closest passage.

    Null and empty texts match nothing, and null ids are reported as null. Duplicate rows on either
    side count once, items with equal texts are all reported, and other columns are ignored. Texts
    are searched in full regardless of length. If either input is empty, so is the result.
    """
    item_ids = benchmark.select(
        F.xxhash64(sanitize_text()).alias("item"), "item_id"
    ).distinct()
    leaks = _find_leak_spans(docs, benchmark, search).join(item_ids, "item")
    return leaks.select(
        F.col("key.id").alias("doc_id"), "item_id", *_SPAN_FIELDS[1:]
    ).distinct()


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop rows that :func:`find_leaks` matches. Other rows, including duplicates, are unchanged."""
    contaminated_keys = materialize(
        _find_leak_spans(docs, benchmark, search).select("key").distinct()
    )
    is_clean_col = unused_column_name(docs, "_clean")
    flagged = join_annotations(
        docs,
        document_key(),
        contaminated_keys,
        lambda match: {is_clean_col: match.isNull()},
    )
    return flagged.filter(is_clean_col).drop(is_clean_col)
