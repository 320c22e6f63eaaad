"""Tests for the document quality rules. The documents are synthetic."""

import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from storelens.llm.line_frequency import QualityRules, apply_quality_rules
from storelens.llm.queries import document_quality
from storelens.llm.rows import WORD_PATTERN
from storelens.llm.text_measures import MEASURES, measure_texts
from tests.comparing import assert_same_rows, sorted_tuples
from tests.llm.texts import DOCUMENTS_SCHEMA, run_reference_sql, random_text


def measured_plainly(text):
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(deadline=None)
@given(st.lists(st.text("aé#  \n\r\x0b\xa0\x1c", max_size=40), min_size=1, max_size=5))
def test_measures_match_reference_implementation(texts):
    actual = measure_texts(pa.array(["left out", *texts])[1:]).to_pylist()
    assert [tuple(row.values()) for row in actual] == list(map(measured_plainly, texts))


def test_document_quality_matches_reference_sql(spark, sample_dir):
    expected = run_reference_sql("document_quality", sample_dir, "documents")
    assert_same_rows(document_quality(spark, sample_dir), expected)


def test_removes_lines_above_per_host_frequency_threshold(frame):
    rows = [
        (n, f"{random_text(n)}\nPage {7**n} of {'THE' if n else 'the'} site!\n--", "a")
        for n in range(6)
    ]
    rows += [
        (10 + n, f"{random_text(n)}\nPage 1 of the site\nPage 1 of the site", None)
        for n in range(5)
    ]
    rows += [(20 + n, random_text(20), "a") for n in range(9)]
    result = apply_quality_rules(frame(rows, DOCUMENTS_SCHEMA))
    assert sorted_tuples(result, "doc_id", "text", "kept") == [
        (doc_id, f"{random_text(doc_id)}\n--" if doc_id < 6 else text, True)
        for doc_id, text, _ in rows
    ]


@pytest.mark.parametrize(
    ("rules", "removed"),
    [
        (QualityRules(max_line_share=0.5), 0),
        (QualityRules(max_line_share=0.49), 10),
        (QualityRules(max_line_share=0.5, max_line_documents=9), 10),
    ],
)
def test_line_threshold_is_capped_fraction_of_host_documents(frame, rules, removed):
    rows = [(n, random_text(n) + "\nStock line" * (n % 2), "a") for n in range(20)]
    result = apply_quality_rules(frame(rows, DOCUMENTS_SCHEMA), rules=rules)
    assert result.agg(F.sum("n_lines_removed")).first()[0] == removed


def test_rejects_documents_over_half_boilerplate_or_under_fifty_words(frame):
    boilerplate = random_text(1)
    rows = [
        (n, f"{boilerplate}\n{'x' * (len(boilerplate) - 4 + n)}", "a") for n in range(6)
    ]
    rows += [(49, random_text(2, 49), "a"), (50, random_text(3, 50), "a")]
    result = apply_quality_rules(frame(rows, DOCUMENTS_SCHEMA))
    assert sorted_tuples(
        result.filter("NOT kept"), "doc_id", "depleted", "base_failed"
    ) == [
        *[(n, True, False) for n in range(3)],
        (49, False, True),
    ]


def test_measures_edge_case_rows_and_preserves_input_columns(odd_docs):
    result = apply_quality_rules(odd_docs.withColumn("KEPT", F.lit("stale"))).collect()
    num_input_columns = len(odd_docs.columns)
    assert Counter(row[:num_input_columns] for row in result) == Counter(
        sorted_tuples(odd_docs)
    )
    for row in result:
        assert tuple(row[name] for name in MEASURES) == measured_plainly(row.text or "")
        assert row.kept is (row.n_words >= 50)


def test_empty_input_returns_no_rows(no_docs):
    assert apply_quality_rules(no_docs).collect() == []
