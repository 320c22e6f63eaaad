"""Boundary tests for reports, with hand-computed expected values. All rows are synthetic."""

from datetime import date, datetime, timedelta

import pytest
from pytest import approx

from storelens import schemas
from storelens.analytics import baskets, refits
from storelens.quality import feeds, tills
from tests.comparing import sorted_tuples

MONDAY = date(2024, 3, 4)
NOON = datetime(2024, 3, 4, 12)


def day(number):
    return MONDAY + timedelta(days=number)


def hour(
    footfall,
    bill_count=0,
    revenue=0.0,
    store="A",
    on=0,
    hour_of_day=10,
    store_format="Mall",
):
    has_footfall = (footfall or 0) > 0
    conversion_rate = bill_count / footfall if has_footfall else None
    return (
        store,
        "Ashby",
        store_format,
        day(on),
        hour_of_day,
        on % 7 > 4,
        footfall,
        bill_count,
        revenue,
        conversion_rate,
        has_footfall,
    )


def bill(number, amount=1.0, seconds=0, store="A", till="T1", items=1):
    sold_at = NOON + timedelta(seconds=seconds)
    return (
        f"{till}-{number}",
        store,
        sold_at,
        items,
        amount,
        "file",
        NOON,
        f"{number:02x}",
    )


@pytest.fixture
def hours(frame):
    return lambda *rows: frame(rows, schemas.GOLD)


@pytest.fixture
def bills(frame):
    return lambda *rows: frame(rows, schemas.SILVER_BILLS)


class TestBills:
    def test_double_charge_window_is_60_seconds_inclusive(self, bills):
        bills_df = bills(
            bill(1),
            bill(2, seconds=60),
            bill(3, seconds=120.000001),
            bill(4, till="T2"),
        )
        assert sorted_tuples(
            tills.find_double_charges(bills_df), "bill_id", "gap_seconds"
        ) == [("T1-2", 60)]

    def test_amount_equal_to_upper_fence_is_not_an_outlier(self, bills):
        amounts = [1, 1.1, 1.1, 1.2, 1.2, 1.2, 1.5, 1.501]
        outliers_df = baskets.amount_outliers(bills(*map(bill, range(8), amounts)))
        assert sorted_tuples(outliers_df, "bill_amount", "upper_fence") == [
            (1.501, 1.5)
        ]

    def test_percentiles_use_nearest_rank(self, bills):
        bills_df = bills(*map(bill, range(5), [10, 20, 30, 40, None]))
        assert sorted_tuples(baskets.amount_percentiles(bills_df)) == [
            ("A", 4, 10, 10, 20, 30, 40, 40, 40)
        ]

    def test_checkout_peak_window_excludes_15_minute_boundary(self, bills):
        bills_df = bills(
            *[bill(1, seconds=second) for second in (0, 1, 900, 900.5, 1801)]
        )
        peak = sorted_tuples(
            baskets.checkout_peaks(bills_df), "peak_bills", "peak_start"
        )
        assert peak == [(3, NOON + timedelta(seconds=1))]

    def test_basket_size_buckets_split_at_zero_and_nine_items(self, bills):
        bills_df = bills(*[bill(1, items=items) for items in (None, -1, 0, 8, 9, 10)])
        distribution_df = baskets.basket_size_distribution(
            bills_df.selectExpr("*", "'Mall' AS format")
        )
        bucket_counts = dict(sorted_tuples(distribution_df, "basket", "bills"))
        assert bucket_counts == {"unknown": 1, "refund": 1, "0": 1, "8": 1, "9+": 2}

    def test_audit_sample_upweights_only_downsampled_stores(self, bills):
        bills_df = bills(
            bill(1), bill(2), bill(3), bill(4, store="B"), bill(5, store="B")
        )
        sample = sorted_tuples(
            baskets.audit_sample(bills_df, per_store=2), "bill_id", "weight"
        )
        assert sample == [("T1-1", 1.5), ("T1-2", 1.5), ("T1-4", 1), ("T1-5", 1)]

    def test_finds_sequence_gaps_across_multiples_of_64(self, frame):
        bill_ids = [(f"T0000001-{number:06d}",) for number in (62, 63, 64, 66, 66, 200)]
        gaps_df = tills.find_sequence_gaps(frame(bill_ids, "bill_id string"))
        assert sorted_tuples(gaps_df.drop("till")) == [(65, 65, 1), (67, 199, 133)]

    def test_distinguishes_till_clock_skew_from_isolated_errors(self, bills):
        skewed_bills = [bill(n, seconds=86_400, till="fast") for n in range(3)]
        busy_till_bills = [
            bill(n, seconds=3600 * (n < 3), till="busy") for n in range(16)
        ]
        backdated_bills = [
            bill(n, seconds=-86_400 * (90 + n), till="old") for n in range(2)
        ]
        errors_df = tills.find_clock_errors(
            bills(*skewed_bills, *busy_till_bills, *backdated_bills)
        )
        assert sorted_tuples(
            errors_df, "till", "kind", "offset_hours", "share_affected", "isolated"
        ) == [
            ("busy", "fast", 1, 3 / 16, True),
            ("fast", "fast", 24, 1, False),
            ("old", "reset", -91 * 24, 0.5, True),
        ]


class TestStoreHours:

    def test_refit_control_stores_require_data_before_and_after_change(
        self, hours, frame
    ):
        formats_by_store = {"A": "mkk", "B": "mmm", "C": "mmm", "D": "mkm"}
        snapshots = [
            (s, "", store_format, day(n))
            for s, formats in formats_by_store.items()
            for n, store_format in enumerate(formats)
        ]
        bill_counts = {
            ("A", 0): 1,
            ("A", 1): 3,
            ("B", 0): 2,
            ("B", 1): 3,
            ("C", 1): 9,
            ("D", 0): 9,
        }
        hourly_df = hours(
            *[hour(10, count, store=s, on=n) for (s, n), count in bill_counts.items()]
        )
        assert sorted_tuples(
            refits.format_change_lift(
                hourly_df, frame(snapshots, schemas.STORE_SNAPSHOTS)
            )
        ) == [("A", day(1), "m", "k", 1, 0.1, 0.3, 0.2, 0.3, approx(2))]


class TestCountersAndFeeds:

    def test_row_is_late_only_if_over_24_hours_after_event_hour_ends(self, frame):
        arrival_times = [
            NOON + timedelta(hours=1, seconds=delay)
            for delay in (-1, 0, 86_400, 86_401)
        ]
        raw_bills_df = frame(
            [
                ("b", "A", str(NOON), "1", "1", arrived_at)
                for arrived_at in arrival_times
            ],
            schemas.RAW_BILLS,
        )
        delays_df = feeds.delivery_delays(frame([], schemas.RAW_FOOTFALL), raw_bills_df)
        assert sorted_tuples(delays_df) == [
            ("bills", MONDAY, 4, 0, 86_401, 86_401, 1, 1)
        ]

    def test_store_id_suggestions_normalize_only_padding_and_case(self, frame):
        raw_bills_df = frame(
            [("b", store, None, "1", "1", NOON) for store in ("S1", " s1", "S2")],
            schemas.RAW_BILLS,
        )
        stores_df = frame([("S1", "Ashby", "Mall")], schemas.STORES)
        unknown_stores_df = feeds.find_unknown_stores(
            frame([], schemas.RAW_FOOTFALL), raw_bills_df, stores_df
        )
        assert sorted_tuples(unknown_stores_df, "store_id", "suggested_store_id") == [
            (" s1", "S1"),
            ("S2", None),
        ]
