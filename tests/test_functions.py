"""Tests for column expressions. The malformed values are synthetic."""

import csv
import io
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from storelens.functions import clock, csv_text, parsing
from storelens.functions.hashing import content_fingerprint, row_hash
from storelens.functions.money import money_total

PARSING_CASES = {
    parsing.read_integer: {
        " +007\t": 7,
        "-2147483648": -(2**31),
        **dict.fromkeys(
            ["2147483648", "7.5", "7.", "1e2", "٧", "\xa07", "\x007", "-", "", None]
        ),
    },
    parsing.read_date: {
        " 2024-02-29\n": date(2024, 2, 29),
        **dict.fromkeys(
            ["2023-02-29", "2024-03", "2024-3-1", "2024-03-01 x", "0000-01-01"]
        ),
    },
    parsing.read_time: {
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        " 2024-03-01T21:59:59.25 ": datetime(2024, 3, 1, 21, 59, 59, 250_000),
        "2024-03-01 21:59:59.9999999": datetime(2024, 3, 1, 21, 59, 59, 999_999),
        **dict.fromkeys(
            ["12:30:00", "2024-03-01", "2024-03-01 24:00:00", "2024-03-01 10:00:60"]
        ),
    },
    parsing.read_amount: {
        " -1.005 ": -1.005,
        "+.5": 0.5,
        "7.": 7.0,
        **dict.fromkeys(["12,50", "¤9.99", "NaN", "Infinity", "1d", ".", "9" * 400]),
    },
}


@pytest.mark.parametrize("read", PARSING_CASES)
def test_unparseable_text_returns_null(frame, read):
    texts_df = frame([(text,) for text in PARSING_CASES[read]], "text string")
    assert dict(texts_df.select("text", read("text")).collect()) == PARSING_CASES[read]


@pytest.mark.parametrize(
    ("amounts", "total"),
    [
        ([1.005], 1.01),
        ([-1.005], -1.01),
        ([0.004, 0.001], 0.01),
        ([1e11, 0.015, -1e11], 0.02),
        ([None], 0),
    ],
)
def test_money_is_summed_exactly_and_rounded_once(frame, amounts, total):
    amounts_df = frame([(amount,) for amount in amounts], "amount double")
    assert amounts_df.agg(money_total("amount")).first()[0] == total


def test_row_hash_treats_null_as_empty_string(frame):
    df = frame([("a", None), ("a", ""), ("a", " ")], "`x.y` string, z string")
    null_hash, empty_hash, space_hash = (
        row[0] for row in df.select(row_hash(df.columns)).collect()
    )
    assert null_hash == empty_hash != space_hash


def test_wall_clock_arithmetic_ignores_dst_transitions(spark):
    before_dst = clock.timestamp_ntz_literal(datetime(2024, 3, 10, 1, 59, 59, 500_000))
    in_dst_gap = clock.timestamp_ntz_literal(datetime(2024, 3, 10, 2, 44))
    expressions = clock.seconds_between(before_dst, in_dst_gap), clock.floor_to_minutes(
        in_dst_gap, 15
    )
    actual = spark.range(1).select(*expressions).first()
    assert actual == (Decimal("2640.5"), datetime(2024, 3, 10, 2, 30))


def test_fingerprint_detects_duplicates_and_null_positions_but_ignores_row_order(frame):
    row_a, row_b = ("x", None), (None, "x")
    tables = [[], [row_a], [row_b], [row_a, row_a], [row_a, row_b], [row_b, row_a]]
    fingerprints = [
        frame(rows, "a string, b string").agg(content_fingerprint("ab")).first()
        for rows in tables
    ]
    assert len(set(fingerprints)) == 5 and fingerprints[-1] == fingerprints[-2]


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    strategies.lists(
        strategies.lists(strategies.text('a ,"\\é'), min_size=1), min_size=10
    )
)
def test_split_fields_parses_csv_writer_output(frame, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines_df = frame(
        [(line,) for line in buffer.getvalue().splitlines()], "line string"
    )
    values = F.transform(csv_text.split_fields(F.col("line")), csv_text.field_value)
    expected = [[field or None for field in record] for record in records]
    assert [row[0] for row in lines_df.select(values).collect()] == expected
