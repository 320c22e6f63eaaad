"""Tests for template line deduplication. All log lines and names are synthetic."""

import pytest
from pyspark.sql import functions as F

from storelens.llm.line_templates import (
    TemplateConfig,
    drop_template_lines,
    recurring_templates,
)
from storelens.llm.queries import template_line_dedup
from tests.comparing import assert_same_rows, sorted_tuples
from tests.llm.texts import DOCUMENTS_SCHEMA, run_reference_sql, random_text

USERS = ["ada", "bo", "cy", "di", "ed"]


def make_byline(index):
    return f"Posted  by {USERS[index % 5]} on 2024-03-{index:02d} in the main forum"


@pytest.fixture(scope="module")
def docs(frame):
    rows = [(n, f"{random_text(n)}\n{make_byline(n)}\n\n{n} 17", "a") for n in range(5)]
    rows += [
        (10 + n, f"Seen in four documents only\n{random_text(10 + n)}", "a")
        for n in range(4)
    ]
    rows += [(20 + n, random_text(20), "a") for n in range(9)]
    rows += [
        (30, "\n".join(["Said often by one document"] * 9), "a"),
        (31, rows[0][1], "a"),
    ]
    return frame(rows, DOCUMENTS_SCHEMA)


def test_query_matches_reference_sql(spark, sample_dir):
    actual = template_line_dedup(spark, sample_dir).toArrow()
    assert_same_rows(
        actual, run_reference_sql("template_line_dedup", sample_dir, "documents")
    )
    assert sum(actual["n_lines_dropped"].to_pylist()) > 100


def test_templates_mask_variable_fields_and_count_distinct_texts(docs):
    assert sorted_tuples(recurring_templates(docs)) == [
        ("Posted by <*> on <*> in the main forum", 5, 0)
    ]


@pytest.mark.parametrize(
    ("keep_first", "changed"), [(False, [0, 1, 2, 3, 4, 31]), (True, [1, 2, 3, 4])]
)
def test_drops_only_recurring_lines(docs, keep_first, changed):
    expected = [
        (
            (doc_id, text.replace(f"\n{make_byline(doc_id % 31)}", ""), 1)
            if doc_id in changed
            else (doc_id, text, 0)
        )
        for doc_id, text in sorted_tuples(docs, "doc_id", "text")
    ]
    cleaned_df = drop_template_lines(docs, keep_first=keep_first)
    assert sorted_tuples(cleaned_df, "doc_id", "text", "n_lines_dropped") == expected


def test_separates_templates_in_same_leaf_and_masks_frequent_values(frame):
    lines = [f"The user {user} came in from {town}" for user in USERS for town in USERS]
    lines += [f"The user has paid for a {user}x" for user in USERS]
    lines += [f"The user {random_text(seed, 5)}" for seed in range(20)]
    docs_df = frame(
        [(n, line, "a") for n, line in enumerate(lines)], DOCUMENTS_SCHEMA
    ).repartition(3)
    assert sorted_tuples(recurring_templates(docs_df), "template", "documents") == [
        ("The user <*> came in from <*>", 25),
        ("The user has paid for a <*>", 5),
    ]


def test_edge_case_rows_are_unchanged(odd_docs):
    cleaned_df = drop_template_lines(
        odd_docs.withColumn("n_lines_dropped", F.lit("stale"))
    )
    assert sorted_tuples(cleaned_df) == [(*row, 0) for row in sorted_tuples(odd_docs)]


def test_drops_correct_lines_when_ids_are_null_or_duplicated(frame):
    rows = [
        (None, f"{random_text(n)}\n" * n + "Stock line", None) for n in range(1, 6)
    ] * 2
    cleaned_df = drop_template_lines(frame(rows, DOCUMENTS_SCHEMA))
    assert sorted_tuples(cleaned_df, "text") == sorted(
        (row[1].removesuffix("\nStock line"),) for row in rows
    )


def test_very_long_line_is_templated_in_full(frame):
    rows = [
        (n, f"{random_text(1, 50_000)} {USERS[n]}\n{USERS[n]}", "a") for n in range(5)
    ]
    assert sorted_tuples(
        drop_template_lines(frame(rows, DOCUMENTS_SCHEMA)), "text"
    ) == [*zip(USERS)]


def test_handles_empty_input_and_rejects_invalid_config(no_docs):
    assert drop_template_lines(no_docs).count() == 0
    with pytest.raises(ValueError, match="usable"):
        TemplateConfig(similarity=0)
