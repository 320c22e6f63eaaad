"""Test the Bloom filter that drops most non-matching rows before a join."""

import pytest

from storelens.operators import screening
from storelens.operators.screening import bloom_might_contain


@pytest.fixture
def rows(spark):
    return spark.range(20_000).selectExpr("id", "string(nullif(id, 0)) AS key")


def bloom_matched_ids(df, keys):
    return {row.id for row in df.filter(bloom_might_contain(keys, "key")).collect()}


def test_matches_all_keys_including_null_with_few_false_positives(rows):
    matched_ids = bloom_matched_ids(rows, rows.filter("id < 2000"))
    assert matched_ids >= set(range(2_000)) and len(matched_ids) < 2_200


def test_empty_filter_matches_no_rows(rows):
    assert not bloom_matched_ids(rows, rows.filter("id < 0"))


def test_saturated_filter_has_no_false_negatives(rows, monkeypatch):
    monkeypatch.setattr(screening, "MOST_WORDS", 100)
    assert bloom_matched_ids(rows, rows.filter("id < 2000")) >= set(range(2_000))
