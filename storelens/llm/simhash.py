"""Near-duplicate document detection with SimHash (Charikar, 2002; Manku et al., 2007).

Texts are scanned once and only their fingerprints are shuffled. Fingerprints are deduplicated
before the search, so exact duplicates add no indexing cost.
"""

from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from storelens.llm.components import connected_components
from storelens.llm.gray_index import PREFIX_BLOCKS, PAGE_SIZE, hamming_links
from storelens.llm.rows import document_key, unused_column_name, sanitize_text
from storelens.llm.workers import batched_text_udf
from storelens.operators.joins import lookup_join
from storelens.sources.scratch import materialize, materialize_result

_SHINGLE_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class SimHash:
    """SimHash over ``shingle_words``-word shingles, matched within ``max_distance`` differing bits.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A fingerprint bit is set if
    it is set in more than half of the shingles' XXH64 hashes, counting duplicates, so a tie gives
    0. A text shorter than the shingle size is a single shingle, and a text with no words has
    fingerprint 0.
    """

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42
    page_size: int = PAGE_SIZE
    front_blocks: int = PREFIX_BLOCKS

    def fingerprint(self, text: bytes) -> int:
        """Return the 64-bit fingerprint as a signed integer, to match Spark's long type."""
        words = text.lower().split()
        width = min(self.shingle_words, len(words))
        shingles = map(
            b" ".join, zip(*(islice(words, start, None) for start in range(width)))
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(self.seed)), np.uint64
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()

    def fingerprints(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            map(self.fingerprint, texts.cast(pa.binary()).to_pylist()), pa.int64()
        )


def _assign_fingerprint_groups(docs: DataFrame, simhash: SimHash) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``group`` (its component's root)."""
    fingerprint = batched_text_udf(docs.sparkSession, simhash.fingerprints, "long")(
        sanitize_text()
    )
    fingerprints = materialize(
        docs.select(document_key().alias("key"), fingerprint.alias("fingerprint"))
    )
    edges = hamming_links(
        fingerprints, simhash.max_distance, simhash.page_size, simhash.front_blocks
    )
    components = connected_components(edges)
    with_roots = lookup_join(
        fingerprints, components.toDF("fingerprint", "root"), ["fingerprint"]
    )
    return with_roots.select(
        "key", "fingerprint", F.coalesce("root", "fingerprint").alias("group")
    )


def near_duplicate_groups(docs: DataFrame, simhash: SimHash = SimHash()) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    ``component_id`` is the smallest id in the row's connected component. Null ids stay null and
    are excluded from that minimum, so it is null only if every id in the component is null.

    Null texts are treated as empty and matched like any other text. Duplicate rows are preserved,
    long texts are never truncated, and other columns are ignored. Empty input returns an empty
    DataFrame.
    """
    grouped = materialize(_assign_fingerprint_groups(docs, simhash))
    component_ids = grouped.groupBy("group").agg(F.min("key.id").alias("component_id"))
    labelled = lookup_join(grouped, component_ids, ["group"])
    return labelled.select(
        F.col("key.id").alias("doc_id"), "fingerprint", "component_id"
    )


def drop_near_duplicates(docs: DataFrame, simhash: SimHash = SimHash()) -> DataFrame:
    """Keep exactly one unmodified row from each group found by :func:`near_duplicate_groups`.

    The row with the smallest ``doc_id`` is kept, with nulls sorted last. Ties are broken by a hash
    of the text, then by a hash of the whole row.
    """
    canonical_key = F.min_by("key", F.struct(F.isnull("key.id"), "key"))
    key_col = unused_column_name(docs, "_key")
    rank_col = unused_column_name(docs, "_copy")
    keys_to_keep = materialize_result(
        lambda: _assign_fingerprint_groups(docs, simhash)
        .groupBy("group")
        .agg(canonical_key.alias(key_col))
        .select(key_col)
    )
    dedup_window = Window.partitionBy(key_col).orderBy(rank_col)
    # Match the key type of keys_to_keep exactly so the join reuses the window's shuffle.
    join_key = document_key().cast(keys_to_keep.schema[key_col].dataType.simpleString())
    return (
        docs.withColumns(
            {key_col: join_key, rank_col: F.xxhash64(F.struct("*").cast("string"))}
        )
        .withColumn(rank_col, F.row_number().over(dedup_window))
        .filter(F.col(rank_col) == 1)
        .join(keys_to_keep, key_col)
        .drop(key_col, rank_col)
    )
