"""Tests for benchmark leak detection. The items and their corrupted copies are synthetic."""

import random

import numpy as np
import pytest

from storelens.llm import qgrams
from storelens.llm.decontamination import (
    LeakSearchConfig,
    drop_contaminated,
    find_leaks,
)
from storelens.llm.qgrams import QGramIndex, normalise_text
from storelens.llm.queries import benchmark_leaks
from tests.comparing import sorted_tuples
from tests.llm.texts import DOCUMENTS_SCHEMA, random_text, read_table_rows

BENCHMARK_SCHEMA = "item_id long, text string"
BENCHMARK_ITEM = random_text(1, 40)


def edit_distance(passage, text, match_substring=True):
    row = [0] * (len(text) + 1) if match_substring else list(range(len(text) + 1))
    for i, passage_char in enumerate(passage, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (passage_char != text_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row) if match_substring else row[-1]


def apply_random_edits(text, num_edits, rng):
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "d", "d" + text[pos]]) + text[pos + 1 :]
    return text


@pytest.mark.parametrize("hits_at_once", [1 << 20, 5])
def test_qgram_search_matches_brute_force_alignment(monkeypatch, hits_at_once):
    monkeypatch.setattr(qgrams, "_HITS_AT_ONCE", hits_at_once)
    rng, match_count = random.Random(5), 0
    for _ in range(60):
        passages = [
            "".join(rng.choices("abc", k=rng.randint(20, 30))) for _ in range(4)
        ]
        max_edits = [rng.randint(0, 4) for _ in passages]
        filler = "".join(rng.choices("abc", k=rng.randint(0, 90)))
        text = filler.join(
            apply_random_edits(passage, rng.randint(0, 6), rng) for passage in passages
        )
        index = QGramIndex(
            [normalise_text(passage)[0] for passage in passages], max_edits, q=4
        )

        actual = {}
        for passage_id, start, end, edits in np.vstack(
            [np.empty((0, 4), int), *index.search(normalise_text(text)[0])]
        ):
            actual[passage_id] = min(edits, actual.get(passage_id, edits))
            assert (
                edit_distance(passages[passage_id], text[max(start, 0) : end], False)
                <= edits
            )
        distances = [edit_distance(passage, text) for passage in passages]
        assert actual == {
            i: edits for i, edits in enumerate(distances) if edits <= max_edits[i]
        }
        match_count += len(actual)
    assert match_count > 60


def test_finds_all_verbatim_leaks_with_few_extra_matches(spark, sample_dir):
    leaks = set(sorted_tuples(benchmark_leaks(spark, sample_dir), "doc_id", "item_id"))
    items = read_table_rows(sample_dir, "benchmark", "item_id", "text")
    verbatim = {
        (doc_id, item_id)
        for doc_id, text in read_table_rows(sample_dir, "documents", "doc_id", "text")
        for item_id, item_text in items
        if item_text in text
    }
    assert verbatim and verbatim <= leaks and len(leaks) <= 1.2 * len(verbatim)


@pytest.mark.parametrize("block_chars", [1_000_000, 200])
def test_detects_edited_uppercased_and_partial_quotations(frame, block_chars):
    excerpt = " ".join(BENCHMARK_ITEM.split()[10:30])
    texts = [
        f"霧\U0001f6d2 -- {BENCHMARK_ITEM}. {random_text(2)} {BENCHMARK_ITEM}",
        BENCHMARK_ITEM.upper().replace(" ", "!!\n"),
        apply_random_edits(BENCHMARK_ITEM, len(BENCHMARK_ITEM) // 15, random.Random(1)),
        f"{random_text(3)} {excerpt} {random_text(4)}",
        "It asked: what is six times sevn, please?",
        f"{random_text(5)} {BENCHMARK_ITEM[:45]}",
        f"{BENCHMARK_ITEM[45:90]} {random_text(6)} yes",
    ]
    docs = frame(
        [(doc_id, text, "a") for doc_id, text in enumerate(texts)], DOCUMENTS_SCHEMA
    )
    items = [
        (7, BENCHMARK_ITEM),
        (8, "What is six times seven, please?"),
        (9, "Yes"),
        (10, random_text(10)),
    ]
    leaks = sorted_tuples(
        find_leaks(
            docs,
            frame(items, BENCHMARK_SCHEMA),
            LeakSearchConfig(block_chars=block_chars),
        )
    )
    assert sorted({leak[:2] for leak in leaks}) == [
        (0, 7),
        (1, 7),
        (2, 7),
        (3, 7),
        (4, 8),
    ]
    assert [(texts[0][start:end], edits) for *_, start, end, edits in leaks[:2]] == [
        (BENCHMARK_ITEM, 0)
    ] * 2


def test_long_run_of_one_character_yields_single_span(frame):
    docs = frame([(1, "a" * 30_000, "a")], DOCUMENTS_SCHEMA)
    items = frame([(1, "a" * 70)], BENCHMARK_SCHEMA)
    assert sorted_tuples(find_leaks(docs, items)) == [(1, 1, 0, 30_000, 0)]


def test_handles_edge_case_documents_and_benchmark_items(odd_docs, cluttered):
    items = [
        (1, random_text(902)),
        (1, random_text(902)),
        (2, random_text(902)),
        (None, random_text(901)),
        (3, None),
    ]
    benchmark = cluttered(
        [*items, (4, ""), (5, random_text(9799, 50))], BENCHMARK_SCHEMA
    )
    leaks = sorted_tuples(find_leaks(odd_docs, benchmark), "doc_id", "item_id")
    assert leaks == [(None, None), (201, 5), (202, 1), (202, 2)]
    assert sorted_tuples(drop_contaminated(odd_docs, benchmark)) == [
        row
        for row in sorted_tuples(odd_docs)
        if row[0] != 201 and row[1] not in (random_text(901), random_text(902))
    ]


def test_empty_inputs_produce_no_leaks(frame, no_docs, odd_docs):
    assert (
        find_leaks(no_docs, frame([(1, BENCHMARK_ITEM)], BENCHMARK_SCHEMA)).count() == 0
    )
    assert (
        drop_contaminated(odd_docs, frame([], BENCHMARK_SCHEMA)).count()
        == odd_docs.count()
    )
