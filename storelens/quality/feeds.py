"""Raw feed quality reports: column profiles, delivery delays and unknown store IDs."""

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.clock import hour_start, seconds_between
from storelens.functions.money import money_total
from storelens.functions.parsing import read_amount, read_date, read_integer, read_time
from storelens.layers.bills import cast_bill_columns, with_time_buckets
from storelens.layers.readings import cast_reading_keys
from storelens.operators.joins import lookup_join
from storelens.operators.ranking import cumulative_counts, percentile_of
from storelens.operators.reshape import prevent_filter_pushdown, union_feeds

# Feed columns that are cast in the Silver layer, keyed by their parser.
_TYPED_COLUMNS = {
    read_date: ["trade_date"],
    read_integer: ["hour", "footfall", "items"],
    read_time: ["bill_ts"],
    read_amount: ["bill_amount"],
}


def _unpivot_text_columns(table_name: str, df: DataFrame) -> DataFrame:
    """Unpivot string columns, adding a zero-count row per column so empty tables still appear."""
    string_columns = [column for column, dtype in df.dtypes if dtype == "string"]
    values = df.unpivot([], string_columns, "column_name", "value").withColumn(
        "rows", F.lit(1)
    )
    placeholders = df.sparkSession.tvf.explode(F.lit(string_columns)).toDF(
        "column_name"
    )
    combined = union_feeds(values, placeholders.withColumn("rows", F.lit(0)))
    return combined.withColumn("table_name", F.lit(table_name))


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return null, distinct and unparseable counts and the maximum length per string column.

    Each table is scanned once. Values are grouped first, so each distinct value is parsed once.
    """
    is_unparseable = F.coalesce(
        *[
            F.when(F.col("column_name").isin(columns), parser("value").isNull())
            for parser, columns in _TYPED_COLUMNS.items()
        ]
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("rows")).otherwise(0))

    return (
        union_feeds(*[_unpivot_text_columns(name, df) for name, df in tables.items()])
        .groupBy("table_name", "column_name", "value")
        .agg(F.sum("rows").alias("rows"))
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("rows").alias("row_count"),
            count_rows_where(F.isnull("value")).alias("null_count"),
            F.count("value").alias("distinct_count"),
            count_rows_where(F.isnotnull("value") & is_unparseable).alias(
                "unreadable_count"
            ),
            F.max(F.length("value")).alias("max_length"),
        )
    )


def delivery_delays(
    raw_footfall: DataFrame, raw_bills: DataFrame, late_after_seconds: int = 86_400
) -> DataFrame:
    """Summarize delays per feed and trading day, in seconds from the end of each row's hour."""
    hourly_feeds = {
        "footfall": cast_reading_keys(raw_footfall),
        "bills": with_time_buckets(cast_bill_columns(raw_bills)),
    }
    delay = (
        F.floor(seconds_between(hour_start(), F.col("received_at"))).cast("bigint")
        - 3600
    )
    combined = union_feeds(
        *[df.withColumn("feed", F.lit(feed)) for feed, df in hourly_feeds.items()]
    )
    delays = (
        prevent_filter_pushdown(combined, "trade_date", "hour")
        .filter(F.isnotnull("trade_date") & F.col("hour").isin(*range(24)))
        .withColumn("delay", delay)
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        cumulative_counts(delays, ["feed", "trade_date"], "delay")
        .groupBy("feed", "trade_date")
        .agg(
            F.sum("count").alias("row_count"),
            percentile_of("delay", 50).alias("median_delay"),
            percentile_of("delay", 95).alias("p95_delay"),
            F.max("delay").alias("max_delay"),
            count_rows_where(F.col("delay") > late_after_seconds).alias("late_rows"),
            count_rows_where(F.col("delay") < 0).alias("early_rows"),
        )
    )


def find_unknown_stores(
    raw_footfall: DataFrame, raw_bills: DataFrame, stores: DataFrame
) -> DataFrame:
    """Return store IDs not in ``stores``, with row counts, total amount and a suggested match.

    Matching ignores only padding and ASCII case, since IDs with close numbers are different stores.
    """
    normalized_id = F.translate(
        F.trim("store_id"), string.ascii_lowercase, string.ascii_uppercase
    )
    suggestions = stores.groupBy(normalized_id.alias("spelling")).agg(
        F.min("store_id").alias("suggested_store_id")
    )
    store_refs = union_feeds(
        cast_bill_columns(raw_bills).select(
            "store_id", "bill_amount", F.lit(True).alias("is_bill")
        ),
        raw_footfall.select("store_id", F.lit(False).alias("is_bill")),
    )
    unknown_ids = (
        lookup_join(
            store_refs.filter(F.isnotnull("store_id")),
            stores,
            ["store_id"],
            "left_anti",
        )
        .groupBy("store_id")
        .agg(
            F.count_if("is_bill").alias("bill_rows"),
            F.count_if(~F.col("is_bill")).alias("reading_rows"),
            money_total("bill_amount").alias("amount"),
        )
    )
    matched = lookup_join(
        unknown_ids.withColumn("spelling", normalized_id), suggestions, ["spelling"]
    )
    return matched.drop("spelling")
