"""Test the cleaning rules on synthetic data with hand-computed expected results."""

from datetime import date, datetime, timedelta

import pytest
from storelens.layers.bills import clean_bills, deduplicate_bills
from storelens.layers.readings import quarantine_footfall
from storelens.layers.store_hours import filter_usable_hours
from storelens.rules import TradingHours
from tests.comparing import sorted_tuples
from tests.feeds import parse_csv_rows

LOAD_TIME = datetime(2025, 4, 6)
FRIDAY = date(2025, 4, 4)
SATURDAY = date(2025, 4, 5)

STORES = [("A", "Ashby", "Mall"), ("B", "Bexley", "Kiosk"), ("C", None, "Mall")]
READINGS = parse_csv_rows(
    """
    A,2025-04-04,10,OK,10
    A,2025-04-04,11,OK,ERR
    A,2025-04-04,12,OFFLINE,0
    A,2025-04-04,13,OK,0
    A,2025-04-04,14,OK,n/a
    A,2025-04-04,21,OK,40
    B,2025-04-05,10,OK,1
    B,2025-04-05,11,,4
    B,2025-04-05,12,OFFLINE,ERR
    B,2025-04-05,13,OK,-3
    X,2025-04-05,10,OK,5
    """,
    LOAD_TIME,
)
BILLS = parse_csv_rows(
    """
    B01,A,2025-04-04 10:00:00,1,100.10
    B01,A,2025-04-04 10:00:00,1,100.10
    B02,A,2025-04-04 10:59:59,2,50.25
    B03,A,2025-04-04 11:05:00,1,900.00
    B04,A,2025-04-04 21:59:59,3,20.00
    B05,A,2025-04-04 22:00:00,1,5.00
    B06,A,2025-04-04 09:59:59,1,5.00
    B07,Y,2025-04-04 03:15:00,1,5.00
    B08,C,2025-04-04 12:00:00,1,5.00
    B09,B,2025-04-05 10:10:00,x,oops
    B10,B,2025-04-05 10:20:00,1,30.00
    """,
    LOAD_TIME,
)
UNMATCHABLE_BILLS = parse_csv_rows(
    """
    B11,A,not-a-time,1,7.00
    B12,A,2025-04-04 15:00:00,1,8.00
    ,A,2025-04-04 10:30:00,1,9.00
    ,A,2025-04-04 10:40:00,1,9.00
    """,
    LOAD_TIME,
)


@pytest.fixture
def chain(chain_of):
    return chain_of(raw_stores=STORES, raw_footfall=READINGS, raw_bills=BILLS)


def test_gold_keeps_all_readings_and_sales_during_sensor_failures(chain):
    store_a = ("A", "Ashby", "Mall", FRIDAY)
    store_b = ("B", "Bexley", "Kiosk", SATURDAY)
    assert sorted_tuples(chain.gold()) == [
        (*store_a, 10, False, 10, 2, 150.35, 0.2, True),
        (*store_a, 11, False, None, 1, 900.0, None, False),
        (*store_a, 12, False, None, 0, 0.0, None, False),
        (*store_a, 13, False, 0, 0, 0.0, None, False),
        (*store_a, 14, False, None, 0, 0.0, None, False),
        (*store_a, 21, False, 40, 1, 20.0, 0.025, True),
        (*store_b, 10, True, 1, 2, 30.0, 2.0, True),
        (*store_b, 11, True, 4, 0, 0.0, 0.0, True),
        (*store_b, 12, True, None, 0, 0.0, None, False),
        (*store_b, 13, True, -3, 0, 0.0, None, False),
        ("X", None, None, SATURDAY, 10, True, 5, 0, 0.0, 0.0, True),
    ]
    assert filter_usable_hours(chain.gold(), usable=False).count() == 6


def test_silver_sensor_ok_is_null_when_status_is_missing(chain):
    null_flag_df = chain.silver_footfall().filter("sensor_ok IS NULL")
    assert sorted_tuples(null_flag_df, "store_id", "hour") == [("B", 11)]


def test_quarantine_selects_error_code_or_optionally_all_non_numeric_values(chain):
    bronze_df = chain.bronze_footfall()
    assert sorted_tuples(quarantine_footfall(bronze_df), "footfall") == [("ERR",)] * 2
    assert sorted_tuples(quarantine_footfall(bronze_df, None), "footfall") == [
        ("ERR",)
    ] * 2 + [("n/a",)]


def test_unknown_store_takes_precedence_over_outside_trading_hours(chain):
    accepted_df, rejected_df = clean_bills(chain.bronze_bills(), chain.stores())
    assert accepted_df.count() == 6
    assert sorted_tuples(rejected_df, "bill_id", "reject_reason") == [
        ("B05", "outside_trading_hours"),
        ("B06", "outside_trading_hours"),
        ("B07", "unknown_store"),
        ("B08", "unknown_store"),
    ]


def test_trading_hours_are_configurable(chain):
    _, rejected_df = clean_bills(
        chain.bronze_bills(), chain.stores(), TradingHours(9, 22)
    )
    assert sorted_tuples(rejected_df, "bill_id") == [("B07",), ("B08",)]
    with pytest.raises(ValueError, match="22 to 9"):
        TradingHours(22, 9)


def test_deduplication_keeps_latest_record_even_if_invalid(chain_of):
    correction = (
        "B01",
        "Y",
        "2025-04-04 10:00:00",
        "1",
        "1.00",
        LOAD_TIME + timedelta(hours=1),
    )
    chain = chain_of(raw_stores=STORES, raw_bills=[BILLS[0], correction])
    assert sorted_tuples(chain.judged_bills(), "bill_amount", "reject_reason") == [
        (1.0, "unknown_store")
    ]


@pytest.mark.parametrize("partitions", [1, 5])
def test_deduplication_breaks_load_time_ties_by_row_hash(chain_of, partitions):
    bronze_df = chain_of(
        raw_bills=[(*BILLS[0][:4], str(n), LOAD_TIME) for n in range(20)]
    ).bronze_bills()
    deduplicated_df = deduplicate_bills(bronze_df.repartition(partitions))
    assert (
        sorted_tuples(deduplicated_df, "_row_hash")
        == sorted_tuples(bronze_df, "_row_hash")[:1]
    )
