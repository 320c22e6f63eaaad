"""Till data checks: duplicate bills, double charges, clock errors and sequence gaps."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens import schemas
from storelens.functions.clock import seconds_between
from storelens.functions.money import exact_total, money_total
from storelens.operators.dedup import find_duplicate_keys
from storelens.operators.joins import lookup_join
from storelens.operators.ranking import with_previous_row

_BILL_ID_PATTERN = r"\AT\d{7}-\d{6}\z"


def _till_id() -> Column:
    return F.substring_index("bill_id", "-", 1).alias("till")


def find_duplicate_ids(raw_bills: DataFrame) -> DataFrame:
    """Return duplicate bill IDs with their counts of ``copies`` and distinct ``versions``.

    ``tied`` flags IDs with multiple versions in the latest load, which arrival time cannot resolve.
    """
    duplicates = find_duplicate_keys(
        raw_bills,
        ["bill_id"],
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
    value_columns = [name for name in schemas.BILL_TEXT if name != "bill_id"]
    return (
        lookup_join(raw_bills, duplicates, ["bill_id"], "inner", nulls_match=True)
        .groupBy(*duplicates.columns, *value_columns)
        .agg(
            F.bool_or(F.col("received_at") == F.col("last_received_at")).alias(
                "in_last_load"
            )
        )
        .groupBy(*duplicates.columns)
        .agg(
            F.count("*").alias("versions"),
            (F.count_if("in_last_load") > 1).alias("tied"),
        )
        .select(
            "bill_id",
            "copies",
            "versions",
            "first_received_at",
            "last_received_at",
            "tied",
        )
    )


def find_double_charges(bills: DataFrame, within_seconds: int = 60) -> DataFrame:
    """Find bills issued shortly after one with the same till, items and amount but another ID."""
    sales = (
        bills.dropna(subset=["bill_id", "bill_ts", "items"])
        .filter(F.col("bill_amount") > 0)
        .select(*schemas.BILL, _till_id())
    )
    gap_seconds = seconds_between(F.col("previous.bill_ts"), F.col("bill_ts"))
    return (
        with_previous_row(
            sales, ["store_id", "till", "items", "bill_amount"], ["bill_ts", "bill_id"]
        )
        .filter(gap_seconds <= within_seconds)
        .select(
            *schemas.BILL,
            F.col("previous.bill_id").alias("previous_bill_id"),
            gap_seconds.cast("double").alias("gap_seconds"),
        )
    )


def find_clock_errors(
    bills: DataFrame,
    max_delay_days: int = 90,
    min_bills: int = 3,
    min_share: float = 0.2,
) -> DataFrame:
    """Summarize bills with implausible timestamps per till and error ``kind``.

    The kind is ``fast`` for bills dated after ingestion and ``reset`` for bills dated more than
    ``max_delay_days`` before it. ``offset_hours`` is the mean of sale time minus ingestion time.
    A faulty clock affects every bill, so it produces ``faulty_days``: ingestion dates on which at
    least ``min_bills`` and ``min_share`` of the till's bills are affected. A till with no faulty
    days is flagged ``isolated``: its errors are outliers, and its clock needs no repair.
    """
    sold_at = F.col("bill_ts")
    ingested_at = F.col("_ingested_at")
    is_too_old = sold_at < ingested_at - F.make_dt_interval(F.lit(max_delay_days))
    error_kind = (
        F.when(sold_at > ingested_at, "fast").when(is_too_old, "reset").alias("kind")
    )
    till_keys = ["store_id", "till"]
    count = F.col("count")
    daily_count = F.sum("count").over(Window.partitionBy(*till_keys, "day"))
    return (
        bills.filter(sold_at.isNotNull())
        .groupBy(
            "store_id", _till_id(), F.to_date(ingested_at).alias("day"), error_kind
        )
        .agg(
            F.count("*").alias("count"),
            F.sum(seconds_between(ingested_at, sold_at)).alias("seconds"),
            exact_total("bill_amount").alias("amount"),
            F.min(ingested_at).alias("first"),
            F.max(ingested_at).alias("last"),
        )
        .withColumn("till_bills", F.sum(count).over(Window.partitionBy(*till_keys)))
        .withColumn("faulty", (count >= min_bills) & (count / daily_count >= min_share))
        .filter(F.isnotnull("kind"))
        .groupBy(*till_keys, "kind")
        .agg(
            F.sum(count).alias("mistimed_bills"),
            (F.sum(count) / F.max("till_bills")).alias("share_affected"),
            (F.sum("seconds").cast("double") / F.sum(count) / 3600).alias(
                "offset_hours"
            ),
            money_total("amount").alias("mistimed_amount"),
            F.min("first").alias("first_seen_at"),
            F.max("last").alias("last_seen_at"),
            F.count_if("faulty").alias("faulty_days"),
            (~F.bool_or("faulty")).alias("isolated"),
        )
    )


def find_sequence_gaps(raw_bills: DataFrame) -> DataFrame:
    """Return the ranges of receipt numbers missing between each till's received bills.

    Numbers are packed into 64-bit bitmap words for the shuffle. Six-digit numbers limit each till
    to 15,625 words.
    """
    bitmaps = (
        raw_bills.filter(F.col("bill_id").rlike(_BILL_ID_PATTERN))
        .withColumn("number", F.substring_index("bill_id", "-", -1).cast("int"))
        .groupBy(
            _till_id(),
            (F.col("number") - F.col("number") % 64).alias("base"),
        )
        .agg(F.bit_or(F.expr("shiftleft(1L, number % 64)")).alias("bits"))
    )
    max_number = F.col("base") + F.length(F.bin("bits")) - 1
    received_numbers = F.filter(
        F.sequence("base", F.col("base") + 63),
        lambda number: F.getbit("bits", number - F.col("base")) == 1,
    )
    number = F.col("number")
    previous = F.col("previous")
    return (
        bitmaps.withColumn(
            "carried",
            F.lag(max_number).over(Window.partitionBy("till").orderBy("base")),
        )
        .withColumn("number", received_numbers)
        .withColumn("previous", F.array_prepend(number, F.col("carried")))
        .select("till", F.inline(F.arrays_zip(previous, number)))
        .filter(number - previous > 1)
        .select(
            "till",
            (previous + 1).alias("first_missing"),
            (number - 1).alias("last_missing"),
            (number - previous - 1).alias("missing_bills"),
        )
    )
