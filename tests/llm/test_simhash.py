"""Tests comparing SimHash near-duplicate groups with a brute-force all-pairs reference."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from storelens.llm.components import connected_components
from storelens.llm.gray_index import (
    BlockPermutations,
    find_close_pairs,
    build_gray_pages,
    hamming_links,
    candidate_page_pairs,
)
from storelens.llm.queries import simhash_components
from storelens.llm.rows import WORD_PATTERN
from storelens.llm.simhash import drop_near_duplicates, near_duplicate_groups
from storelens.sources.scratch import materialize
from tests.comparing import sorted_tuples
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    edge_case_documents,
    random_text,
    read_table_rows,
)


def reference_simhash(text):
    words = re.findall(
        WORD_PATTERN, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_close_pairs(fingerprints, max_distance):
    fingerprints = np.array(fingerprints, np.uint64)
    return np.argwhere(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    ).tolist()


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def make_clustered_fingerprints(count):
    """Generate chains and dense clusters of fingerprints, including 64-bit boundary values."""
    rng = random.Random(count)
    fingerprints = [0, 2**64 - 1, 2**63]
    while len(fingerprints) < count:
        base = rng.choice(
            [rng.getrandbits(64), fingerprints[2], *rng.choices(fingerprints, k=4)]
        )
        fingerprints.append(
            base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        )
    return fingerprints


def test_query_matches_brute_force(spark, sample_dir):
    ids, texts = zip(*read_table_rows(sample_dir, "documents", "doc_id", "text"))
    fingerprints = [reference_simhash(text) for text in texts]
    roots = reference_connected_components(
        ids, [(ids[a], ids[b]) for a, b in brute_force_close_pairs(fingerprints, 3)]
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", roots[doc_id])
        for doc_id, fingerprint in zip(ids, fingerprints)
    ]
    assert sorted_tuples(simhash_components(spark, sample_dir)) == sorted(expected)


def test_find_close_pairs_matches_brute_force():
    fingerprints = np.array(make_clustered_fingerprints(700), np.uint64)
    batches = find_close_pairs(
        fingerprints, fingerprints[:37].copy(), max_distance=3, front_bits=0
    )
    actual = sorted(np.vstack([np.column_stack(batch) for batch in batches]).tolist())
    assert actual == [
        pair for pair in brute_force_close_pairs(fingerprints, 3) if pair[1] < 37
    ]


@pytest.mark.parametrize(
    ("distance", "page_size", "front"),
    [
        (3, 5, 2),
        (3, 10_000, 2),
        (4, 64, 2),
        (1, 1, 2),
        (0, 7, 2),
        (3, 5, 1),
        (0, 7, 1),
        (2, 9, 3),
    ],
)
def test_hamming_links_produce_same_components_as_brute_force(
    frame, distance, page_size, front
):
    fingerprints = make_clustered_fingerprints(600)
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    edges_df = hamming_links(
        frame([*zip(signed)], "fingerprint long"), distance, page_size, front
    )
    close_pairs = [
        (signed[a], signed[b])
        for a, b in brute_force_close_pairs(fingerprints, distance)
    ]
    assert reference_connected_components(
        signed, edges_df.collect()
    ) == reference_connected_components(signed, close_pairs)


def test_candidate_page_pairs_stay_sparse_when_fingerprints_share_16_bits(spark):
    fingerprint = F.shiftrightunsigned(F.xxhash64("id"), 16).alias("fingerprint")
    skewed_df = spark.range(4000).select(fingerprint)

    def pairs_per_page(permutations):
        pages_df = materialize(build_gray_pages(skewed_df, permutations, page_size=50))
        return (
            candidate_page_pairs(pages_df, permutations.max_distance).count()
            / pages_df.count()
        )

    assert (
        pairs_per_page(BlockPermutations(3))
        < 1
        < 5
        < pairs_per_page(BlockPermutations(3, front_blocks=1))
    )


@pytest.mark.parametrize(("distance", "front"), [(-1, 2), (63, 2), (3, 0)])
def test_rejects_invalid_block_config(distance, front):
    with pytest.raises(ValueError, match="blocks"):
        BlockPermutations(distance, front)


def test_connected_components_on_path_star_and_cycle_graphs(frame):
    path_nodes = random.Random(1).sample(range(200), 200)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((900, leaf) for leaf in range(800, 1000)),
    ]
    edges += [(-1, -2), (-2, -3), (-3, -1), (-3, -1)]
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(frame(edges, "a long, b long"))
    assert sorted_tuples(components_df) == sorted(
        pair for pair in roots.items() if pair[0] != pair[1]
    )


def test_assigns_group_to_every_edge_case_row(odd_docs):
    actual = near_duplicate_groups(odd_docs).collect()
    assert sorted(
        ((doc_id, fingerprint % 2**64, root) for doc_id, fingerprint, root in actual),
        key=str,
    ) == sorted(
        (
            (doc_id, reference_simhash(text), doc_id if (text or "").strip() else 100)
            for doc_id, text, _ in edge_case_documents()
        ),
        key=str,
    )


def test_deduplication_keeps_exactly_one_row_per_group(cluttered):
    text = random_text(1, 4000)
    rows = [
        (None, text, "a"),
        (3, f"{text} more", "a"),
        (4, text, "a"),
        (None, random_text(2), None),
    ]
    rows += [
        (5, None, "a"),
        (6, " ", "a"),
        (7, random_text(3), "a"),
        (7, random_text(3), "a"),
        (7, random_text(4), "a"),
    ]
    docs_df = cluttered(rows, DOCUMENTS_SCHEMA)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    actual = sorted_tuples(deduplicated_df, "doc_id", "text", "source")
    assert len(actual) == 5 and set(actual) == {rows[i] for i in (1, 3, 4, 6, 8)}


def test_empty_input_returns_no_rows(no_docs):
    assert (
        near_duplicate_groups(no_docs).collect()
        == drop_near_duplicates(no_docs).collect()
        == []
    )
