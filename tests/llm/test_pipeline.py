"""End-to-end tests for the corpus pipeline. The documents and benchmark are synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from storelens.llm.queries import PIECE_MODEL
from storelens.llm.sentence_pieces import decode_pieces
from storelens.sources.scratch import materialize
from tests.comparing import sorted_tuples
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    edge_case_documents,
    random_text,
    write_table,
)

BENCHMARK_ITEM = random_text(77, 40)


@pytest.fixture
def folder(tmp_path):
    return write_table(
        tmp_path,
        "benchmark",
        [(1, BENCHMARK_ITEM), (None, None)],
        "item_id long, text string",
    )


def test_pipeline_applies_all_stages(spark, folder, tmp_path):
    long_text = random_text(30, 4000)
    rows = [(n, f"{random_text(n)}\nWelcome to this source", "a") for n in range(6)]
    rows += [
        (n, f"Filed at {n} past noon\n{random_text(n)}", f"s{n}") for n in range(10, 15)
    ]
    rows += [(n, f"{random_text(20)} {n}", f"s{n}") for n in range(20, 25)]
    rows += [(30, long_text, "b"), (31, long_text, "b"), (32, f"{long_text} more", "c")]
    rows += [
        (40, f"{random_text(40)} {BENCHMARK_ITEM}", "b"),
        (41, "too short", "b"),
        (42, "spam " * 90, "b"),
    ]
    rows_with_length = [(*row, len(row[1])) for row in rows]
    write_table(
        tmp_path, "documents", rows_with_length, f"{DOCUMENTS_SCHEMA}, n_chars long"
    )

    decoded_df = decode_pieces(corpus_pipeline.run(spark, folder), PIECE_MODEL)
    expected_texts = {n: random_text(n) for n in [*range(6), *range(11, 15)]}
    expected_texts |= {
        10: f"Filed at 10 past noon\n{random_text(10)}",
        20: f"{random_text(20)} 20",
        30: long_text,
    }
    expected = [
        (doc_id, text, len(text)) for doc_id, text in sorted(expected_texts.items())
    ]
    assert sorted_tuples(decoded_df, "doc_id", "text", "n_chars") == expected


@pytest.mark.parametrize(("number", "lost"), list(enumerate([12, 0, 5, 0, 0])))
def test_each_stage_handles_edge_case_rows_and_preserves_columns(
    spark, odd_docs, folder, number, lost
):
    conflicting_columns = dict.fromkeys(
        ["kept", "n_words", "n_lines_dropped"], F.lit("extra")
    )
    docs_df = odd_docs.withColumns(conflicting_columns)
    result_df = materialize(corpus_pipeline.STAGES[number][1](spark, docs_df, folder))
    assert result_df.count() == len(edge_case_documents()) - lost
    if number < len(corpus_pipeline.STAGES) - 1:
        assert result_df.dtypes == docs_df.dtypes and set(
            sorted_tuples(result_df)
        ) <= set(sorted_tuples(docs_df))


def test_empty_input_returns_no_rows(spark, folder, tmp_path):
    write_table(tmp_path, "documents", [], DOCUMENTS_SCHEMA)
    assert corpus_pipeline.run(spark, folder).collect() == []
