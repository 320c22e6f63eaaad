"""Test that approximate counts stay within their error bounds of the exact counts."""

from datetime import timedelta

import pandas as pd
import pytest

from storelens.analytics import queries


@pytest.fixture(scope="module", params=["sample_dir", "messy_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def to_week_start(timestamps):
    return timestamps.dt.date.map(
        lambda day: day - timedelta(day.weekday()), na_action="ignore"
    )


def test_approx_distinct_bills_per_day_week_and_overall(spark, folder):
    bills_pdf = pd.read_parquet(f"{folder}/raw_bills.parquet").dropna(subset="bill_id")
    period_starts = {
        "day": bills_pdf.received_at.dt.date,
        "week": to_week_start(bills_pdf.received_at),
    }
    ids_by_period = {
        (period, start): ids
        for period in period_starts
        for start, ids in bills_pdf.bill_id.groupby(period_starts[period])
    }
    ids_by_period["all", None] = bills_pdf.bill_id

    result_rows = queries.approx_distinct_bills(spark, folder).collect()
    assert len(result_rows) == len(ids_by_period)
    for period, start, row_count, estimate in result_rows:
        assert row_count == len(ids_by_period[period, start])
        assert estimate == pytest.approx(
            ids_by_period[period, start].nunique(), rel=0.03, abs=1
        )
