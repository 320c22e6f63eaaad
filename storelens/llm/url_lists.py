"""Filter captures against the blocklists and allowlists in effect at each page's fetch time.

Each list is a change log of ``(list_name, pattern, action, effective_at)`` entries with an optional
``expires_at``. A pattern is a host, which also matches its subdomains, plus an optional path
prefix. Naive timestamps, dates and strings are interpreted as UTC.

Both inputs may be large. Captures are equi-joined to entries on pattern and time bucket, so each
capture is compared only with entries from its own period, never with a pattern's full history.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.clock import MICROS_PER_MINUTE, epoch_micros, slot_start
from storelens.llm.rows import join_annotations
from storelens.llm.urls import host_labels, path_segments
from storelens.operators.joins import lookup_join
from storelens.sources.scratch import materialize

# In ascending order of priority, for breaking ties between entries with the same timestamp.
REMOVE, ALLOW, BLOCK = ACTIONS = "remove", "allow", "block"

_MICROS_PER_DAY = 24 * 60 * MICROS_PER_MINUTE
_OPEN_END_MICROS = (1 << 63) - 1
_ENTRY_KEYS = ["list_name", "pattern"]


def _to_epoch_micros(df: DataFrame, col_name: str) -> Column:
    if df.select(col_name).dtypes[0][1] == "timestamp":
        return F.unix_micros(col_name)
    return epoch_micros(F.col(col_name).try_cast("timestamp_ntz"))


def _build_pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def _deduplicate_entries(entries: DataFrame) -> DataFrame:
    """Drop invalid entries and keep one per list, pattern and effective time."""
    labels = host_labels(F.col("pattern"))
    segments = path_segments(F.col("pattern"))
    expiry = (
        _to_epoch_micros(entries, "expires_at")
        if "expires_at" in entries.columns
        else F.lit(None)
    )
    parsed = entries.select(
        "list_name",
        _build_pattern(labels, segments).alias("pattern"),
        F.struct(
            F.size(labels).alias("labels"), F.size(segments).alias("segments")
        ).alias("depth"),
        _to_epoch_micros(entries, "effective_at").alias("start"),
        F.array_position(F.lit([*ACTIONS]), F.lower("action")).alias("strength"),
        F.coalesce(expiry, F.lit(_OPEN_END_MICROS)).alias("expiry"),
    )
    is_valid = (
        (F.col("depth.labels") > 0) & (F.col("strength") > 0) & F.isnotnull("start")
    )
    return (
        parsed.filter(is_valid)
        .groupBy(*_ENTRY_KEYS, "depth", "start")
        .agg(F.max(F.struct("strength", "expiry")).alias("winner"))
        .select(*_ENTRY_KEYS, "depth", "start", "winner.*")
    )


def _build_intervals(entries: DataFrame) -> DataFrame:
    """Compute ``start`` and ``end`` in microseconds, windowing by day to handle long histories."""
    changes = materialize(
        _deduplicate_entries(entries).withColumn(
            "day", slot_start(F.col("start"), _MICROS_PER_DAY)
        )
    )
    next_start_later_day = F.lead("start").over(
        Window.partitionBy(*_ENTRY_KEYS).orderBy("day")
    )
    next_start_same_day = F.lead("start").over(
        Window.partitionBy(*_ENTRY_KEYS, "day").orderBy("start")
    )
    daily_starts = changes.groupBy(*_ENTRY_KEYS, "day").agg(
        F.min("start").alias("start")
    )
    with_next_start = lookup_join(
        changes.withColumn("next_today", next_start_same_day),
        daily_starts.select(
            *_ENTRY_KEYS, "day", next_start_later_day.alias("next_later")
        ),
        [*_ENTRY_KEYS, "day"],
        nulls_match=True,
    )
    action = F.element_at(F.lit([*ACTIONS]), F.col("strength").cast("int")).alias(
        "action"
    )
    end = F.least("next_today", "next_later", "expiry").alias("end")
    intervals = with_next_start.select(*_ENTRY_KEYS, "depth", action, "start", end)
    return intervals.filter(
        (F.col("action") != REMOVE) & (F.col("start") < F.col("end"))
    )


def _interval_columns(interval: Column) -> dict[str, Column]:
    return {
        **{name: interval[name] for name in (*_ENTRY_KEYS, "action")},
        "valid_from": F.timestamp_micros(interval["start"]),
        "valid_to": F.timestamp_micros(
            F.nullif(interval["end"], F.lit(_OPEN_END_MICROS))
        ),
    }


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Return the half-open interval ``[valid_from, valid_to)`` of each block or allow entry.

    An interval ends at its expiry or at the next entry for the same list and pattern; a null
    ``valid_to`` means it is open-ended. Ties on effective time are broken by action (block, then
    allow, then remove), then by latest expiry. Entries are deduplicated, null list names are
    treated as one list, and entries without a host, a timestamp or a known action are ignored.
    """
    intervals = _build_intervals(entries).select(F.struct("*").alias("interval"))
    return intervals.withColumns(_interval_columns(F.col("interval"))).drop("interval")


def _candidate_patterns(
    captures: DataFrame, max_labels: int, max_segments: int, period_micros: int
) -> DataFrame:
    """Explode each capture into the patterns that could match it, up to the given depths."""
    url = F.col("key.url")
    fetch_time = F.col("key.at")
    parsed = captures.withColumns(
        {"labels": host_labels(url), "segments": path_segments(url)}
    )
    suffix_lengths = F.sequence(F.lit(1), F.least(F.size("labels"), F.lit(max_labels)))
    prefix_lengths = F.sequence(
        F.lit(0), F.least(F.size("segments"), F.lit(max_segments))
    )

    def build_host_patterns(num_labels: Column) -> Column:
        host = F.slice("labels", -num_labels, num_labels)
        return F.transform(
            prefix_lengths,
            lambda length: _build_pattern(host, F.slice("segments", 1, length)),
        )

    return (
        parsed.filter(F.size("labels") > 0)
        .select(
            "key",
            F.explode(
                F.flatten(F.transform(suffix_lengths, build_host_patterns))
            ).alias("pattern"),
        )
        .withColumn(
            "period",
            F.explode(
                F.array(slot_start(fetch_time, period_micros), F.lit(_OPEN_END_MICROS))
            ),
        )
    )


def _bucket_by_period(
    intervals: DataFrame, min_time: int, max_time: int, period_micros: int
) -> DataFrame:
    """Explode each interval into the time buckets it overlaps within the captures' time range.

    Intervals that end after the last capture, at most one per list and pattern, go into a single
    sentinel bucket instead.
    """
    first_period = slot_start(F.greatest("start", F.lit(min_time)), period_micros)
    periods = F.sequence(
        first_period, F.col("end") - 1, F.lit(period_micros).cast("long")
    )
    buckets = F.when(F.col("end") > max_time, F.lit([_OPEN_END_MICROS])).otherwise(
        periods
    )
    overlapping = intervals.filter(
        (F.col("start") <= max_time) & (F.col("end") > min_time)
    )
    return overlapping.withColumn("period", F.explode(buckets))


def flag_blocked_captures(
    captures: DataFrame,
    entries: DataFrame,
    fetched_at: str = "fetched_at",
    period_days: int = 30,
) -> DataFrame:
    """Add ``blocked`` and the :func:`validity_intervals` columns of the best-matching entry.

    Entries that match ``url`` and are valid at fetch time are ranked by longest host, then longest
    path, then block over allow, then latest effective time, then list name descending. If nothing
    matches, ``blocked`` is false and the entry columns are null. The same applies to a null URL,
    a null fetch time or an empty list.

    All rows are preserved, including duplicates. Existing columns are kept unless an added column
    has the same name. URLs may be any length. Empty input produces an empty result.
    """
    period_micros = period_days * _MICROS_PER_DAY
    join_key = F.struct("url", _to_epoch_micros(captures, fetched_at).alias("at"))
    capture_keys = materialize(captures.select(join_key.alias("key")).distinct())
    intervals = materialize(_build_intervals(entries))
    min_time, max_time = capture_keys.agg(
        F.zeroifnull(F.min("key.at")), F.zeroifnull(F.max("key.at"))
    ).first()
    max_labels, max_segments = intervals.agg(
        F.max("depth.labels"), F.max("depth.segments")
    ).first()

    candidates = _candidate_patterns(
        capture_keys, max_labels or 1, max_segments or 0, period_micros
    )
    matches = lookup_join(
        candidates,
        _bucket_by_period(intervals, min_time, max_time, period_micros),
        ["pattern", "period"],
        "inner",
    )
    precedence = F.struct("depth", "action", "start", *_ENTRY_KEYS, "end")
    annotations = (
        matches.filter(
            (F.col("start") <= F.col("key.at")) & (F.col("key.at") < F.col("end"))
        )
        .groupBy("key")
        .agg(F.max(precedence).alias("entry"))
    )

    def build_output_columns(annotation: Column) -> dict[str, Column]:
        return {
            "blocked": annotation["entry"]["action"].eqNullSafe(BLOCK),
            **_interval_columns(annotation["entry"]),
        }

    return join_annotations(captures, join_key, annotations, build_output_columns)
