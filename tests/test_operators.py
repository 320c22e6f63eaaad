"""Test the distributed operators against simple single-partition reference results."""

import math
import random

import pytest
from pyspark.sql import functions as F

from storelens.operators.joins import as_of_join, lookup_join
from storelens.operators.ranking import (
    cumulative_counts,
    percentile_of,
    running_totals,
    with_previous_row,
    with_rank,
)
from storelens.operators.reshape import expand_counts, table_row_counts, union_feeds
from tests.comparing import sorted_tuples


@pytest.fixture
def many_blocks(settings):
    """Keep small shuffles spread across many partitions to simulate large datasets."""
    settings({"spark.sql.shuffle.partitions": "11"})
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def values():
    rng = random.Random(0)
    keys = ["hot"] * 5 + ["a", None]
    return [
        (row_id, rng.choice(keys), rng.choice([7, 7, rng.randint(-900, 900)]))
        for row_id in range(900)
    ]


def test_running_totals_accumulate_across_partitions(frame, values, many_blocks):
    df = frame(values, "id int, key string, value int")
    totals_df = running_totals(
        df, [F.desc("value"), "id"], place=F.lit(1), sum=F.col("value")
    )
    sorted_rows = sorted(values, key=lambda row: (-row[2], row[0]))
    amounts = [value for *_, value in sorted_rows]
    assert sorted_tuples(totals_df, "place", "id", "sum", "sum_total") == [
        (position, row[0], sum(amounts[:position]), sum(amounts))
        for position, row in enumerate(sorted_rows, 1)
    ]


def test_tied_values_have_equal_rank_across_partitions(frame, values, many_blocks):
    ranked_df = with_rank(
        frame(values, "id int, key string, value int"), ["key"], "value"
    )
    assert sorted_tuples(ranked_df, "id", "rank") == [
        (
            row_id,
            1
            + sum(
                other_key == key and other_value > value
                for _, other_key, other_value in values
            ),
        )
        for row_id, key, value in values
    ]


def test_finds_previous_row_per_group_across_partitions(frame, values, many_blocks):
    result_df = with_previous_row(
        frame(values, "id int, key string, value int"), ["key", "value"], ["id"]
    )
    last_id_by_group, expected = {}, []
    for row_id, *group_key in values:
        expected.append((row_id, last_id_by_group.get(tuple(group_key))))
        last_id_by_group[tuple(group_key)] = row_id
    assert sorted_tuples(result_df, "id", "previous.id") == expected


def test_percentiles_match_nearest_rank_values(frame, values, many_blocks):
    percents = 1, 10, 50, 90, 100
    counts_df = cumulative_counts(
        frame(values, "id int, key string, value int"), ["key"], "value"
    )
    result_rows = (
        counts_df.groupBy("key")
        .agg(*[percentile_of("value", p) for p in percents])
        .collect()
    )
    assert len(result_rows) == 3
    for key, *percentiles in result_rows:
        sorted_values = sorted(
            value for _, group_key, value in values if group_key == key
        )
        assert percentiles == [
            sorted_values[math.ceil(len(sorted_values) * p / 100) - 1] for p in percents
        ]


@pytest.mark.parametrize(("nulls_match", "of_null"), [(False, None), (True, "none")])
def test_lookup_join_matches_null_keys_only_when_enabled(frame, nulls_match, of_null):
    df = frame([(1, "a"), (2, None), (3, "b")], "id int, key string")
    lookup_df = frame([("a", "first"), (None, "none")], "key string, name string")
    joined_df = lookup_join(df, lookup_df, ["key"], nulls_match=nulls_match)
    assert sorted_tuples(joined_df) == [
        (1, "a", "first"),
        (2, None, of_null),
        (3, "b", None),
    ]


def test_as_of_join_keeps_version_with_null_value(frame):
    df = frame([("a", day) for day in range(1, 6)], "key string, day int")
    changes = [("a", 2, "x"), ("a", 2, "x"), ("a", 4, None)]
    versions_df = frame(changes, "key string, since int, name string")
    joined_df = as_of_join(df, versions_df, ["key"], "day", "since")
    assert sorted_tuples(joined_df, "day", "name") == [
        (1, None),
        (2, "x"),
        (3, "x"),
        (4, None),
        (5, None),
    ]


def test_counts_expand_across_chunks_and_partitions(frame):
    counts = [0, None, -2, 1, 10, 11, 205]
    expanded_df = expand_counts(
        frame([(count,) for count in counts], "n int"), "n", "at", chunk=10
    )
    assert sorted_tuples(expanded_df) == [
        (n, i) for n in counts[3:] for i in range(1, n + 1)
    ]
    assert (
        expanded_df.filter("n = 205").select(F.spark_partition_id()).distinct().count()
        > 1
    )


def test_unions_feeds_by_name_and_counts_table_rows(frame):
    left_df = frame([(1, "x"), (1, "x")], "a int, b string")
    right_df = frame([("y",)], "b string")
    assert sorted_tuples(union_feeds(left_df, right_df)) == [
        (None, "y"),
        (1, "x"),
        (1, "x"),
    ]
    counts_df = table_row_counts({"left": left_df, "none": left_df.limit(0)})
    assert sorted_tuples(counts_df) == [("left", 2), ("none", 0)]
