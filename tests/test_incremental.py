"""Tests that incremental loads match a full rebuild and are idempotent."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from storelens.incremental.store_history import StoreHistory
from storelens.views import Chain
from tests.comparing import (
    assert_same_rows,
    run_reference_sql,
    file_mtimes,
    sorted_tuples,
)
from tests.feeds import parse_csv_rows

CUTOFF = date(2024, 3, 11)
STORES = [("A", "Ashby", "Mall")]

# Synthetic bills and footfall readings.
EARLY_BILLS = parse_csv_rows(
    """
    moves,A,2024-03-04 10:00:00,1,10
    spoils,A,2024-03-05 10:00:00,1,20
    heals,A,2024-03-05 03:00:00,1,30
    resent,A,2024-03-05 10:00:00,1,40
    stays,A,2024-03-07 10:00:00,1,50
    waits,B,2024-03-07 10:00:00,1,60
    waits at night,B,2024-03-07 03:00:00,1,70
    """,
    datetime(2024, 3, 8),
)
LATE_BILLS = parse_csv_rows(
    """
    moves,A,2024-03-06 10:00:00,1,11
    spoils,A,2024-03-05 03:00:00,1,20
    heals,A,2024-03-05 10:00:00,1,30
    resent,A,2024-03-05 10:00:00,1,40
    """,
    datetime(2024, 3, 12),
)
READINGS = [
    ("A", f"2024-03-0{day}", "10", "OK", "9", datetime(2024, 3, 8))
    for day in (4, 5, 6, 7)
]


@pytest.fixture
def chain(chain_of):
    return chain_of(
        raw_stores=STORES, raw_bills=EARLY_BILLS + LATE_BILLS, raw_footfall=READINGS
    )


def test_incremental_history_merge_matches_full_rebuild_and_is_idempotent(
    spark, lake, messy_dir
):
    snapshots_df = Chain(spark, messy_dir).feed("store_snapshots")
    history = StoreHistory(lake)
    for (snapshot_date,) in sorted_tuples(snapshots_df.select("listed_on").distinct()):
        history.merge(snapshots_df.filter(F.col("listed_on") == snapshot_date))
    assert_same_rows(
        history.table.read(), run_reference_sql("store_history", messy_dir)
    )

    mtimes_before_replay = file_mtimes(lake.path("store_history"))
    history.merge(snapshots_df)
    assert file_mtimes(lake.path("store_history")) == mtimes_before_replay
