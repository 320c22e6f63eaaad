"""Partition ordered groups of rows into contiguous shards, minimising the largest shard.

Spark computes running totals of the group sizes. A binary search then finds the smallest capacity
at which greedy packing fits all groups. Only boundaries near the split points are needed, so they
are fetched coarse to fine. The number fetched grows with the shard count and the logarithm of the
group count.
"""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.operators.joins import lookup_join
from storelens.operators.ranking import running_totals, with_index
from storelens.sources.scratch import materialize

FAN_OUT = 128


def _numbers(values: Iterable[int]) -> Column:
    return F.from_json(F.lit(json.dumps(list(values))), "array<long>")


class _Boundaries:
    """Group end offsets, fetched to the driver incrementally.

    A gap that still contains unfetched boundaries is treated as splittable at any offset. This
    relaxation only makes packing easier: an infeasible capacity stays infeasible after refinement,
    and a plan with no split point inside a gap is exact.
    """

    def __init__(self, groups: DataFrame, num_groups: int, num_shards: int) -> None:
        self._groups, self._count = groups, num_groups
        self._offsets = {0: 0}
        self.rows_before = {0: 0}
        self.gaps_cut: set[tuple[int, int]] = set()
        self._fetch(range(max(num_groups - num_shards, 0), num_groups + 1))
        self.total = self._offsets[num_groups]

    def at_most(self, offset: int) -> int:
        offset = min(offset, self.total)
        floor_index = bisect_right(self._ordered, offset) - 1
        return (
            offset if self._divides(floor_index, offset) else self._ordered[floor_index]
        )

    def at_least(self, offset: int) -> int:
        offset = min(max(offset, 0), self.total)
        floor_index = bisect_right(self._ordered, offset) - 1
        return (
            offset
            if self._divides(floor_index, offset)
            else self._ordered[floor_index + 1]
        )

    def before_last(self, num_groups: int) -> int:
        return self._offsets[max(self._count - num_groups, 0)]

    def open_gaps(self, fan_out: int) -> None:
        """Fetch up to ``fan_out`` evenly spaced boundaries in each gap containing a split point."""
        ranks = []
        for low, high in self.gaps_cut:
            stride = 1
            while stride * fan_out < high - low:
                stride *= fan_out
            ranks += range(low + stride, high, stride)
        self._fetch(ranks)

    def _divides(self, floor_index: int, offset: int) -> bool:
        if self._ordered[floor_index] == offset:
            return True
        low, high = self._ranks[floor_index : floor_index + 2]
        if high - low > 1:
            self.gaps_cut.add((low, high))
        return high - low > 1

    def _fetch(self, ranks: Iterable[int]) -> None:
        ranks_df = self._groups.sparkSession.range(1).select(
            F.explode(_numbers(ranks)).alias("rank")
        )
        matched = self._groups.join(F.broadcast(ranks_df), "rank").select(
            "rank", "offset", "members"
        )
        for rank, offset, row_offset in matched.collect():
            self._offsets[rank], self.rows_before[offset] = offset, row_offset
        self._ranks, self._ordered = sorted(self._offsets), sorted(
            self._offsets.values()
        )


def _fits_in_shards(boundaries: _Boundaries, num_shards: int, capacity: int) -> bool:
    """Return whether greedy packing fits all groups into ``num_shards`` shards of ``capacity``."""
    end_offset = 0
    for _ in range(num_shards):
        end_offset = boundaries.at_most(end_offset + capacity)
    return end_offset == boundaries.total


def _choose_shard_offsets(
    boundaries: _Boundaries,
    num_shards: int,
    capacity: int,
    oversized_groups: dict[int, int],
) -> list[int]:
    """Return the start offset of each shard.

    Many split points satisfy the capacity, but the greedy ones would underfill the last shards.
    Each split is therefore placed as close to an even share as the capacity allows.
    ``oversized_groups`` maps end offset to size for groups larger than an even share; each is
    assumed to occupy its own shard.
    """
    min_starts = [boundaries.total]
    for _ in range(num_shards - 1):
        min_starts.append(boundaries.at_least(min_starts[-1] - capacity))
    starts = [0]
    for remaining_shards in range(num_shards - 1, 0, -1):
        start = starts[-1]
        remaining_oversized = [
            size for offset, size in oversized_groups.items() if offset > start
        ]
        target = start + (boundaries.total - start - sum(remaining_oversized)) // max(
            remaining_shards + 1 - len(remaining_oversized), 1
        )
        lower = boundaries.at_most(target)
        upper = boundaries.at_least(target)
        nearest = lower if target - lower <= upper - target else upper
        max_start = min(
            boundaries.at_most(start + capacity),
            boundaries.before_last(remaining_shards),
        )
        starts.append(
            max(
                min(nearest, max_start),
                min_starts[remaining_shards],
                boundaries.at_least(start + 1),
            )
        )
    return starts


def _shard_row_offsets(groups: DataFrame, num_shards: int, fan_out: int) -> list[int]:
    """Return the number of rows preceding each shard."""
    boundaries = _Boundaries(groups, groups.count(), num_shards)
    oversized_df = groups.filter(F.col("size") > boundaries.total // num_shards)
    oversized_groups = dict(oversized_df.select("offset", "size").collect())
    while True:
        capacities = range(boundaries.total + 1)
        capacity = bisect_left(
            capacities,
            True,
            key=lambda size: _fits_in_shards(boundaries, num_shards, size),
        )
        boundaries.gaps_cut.clear()
        starts = _choose_shard_offsets(
            boundaries, num_shards, capacity, oversized_groups
        )
        if not boundaries.gaps_cut:
            return [boundaries.rows_before[start] for start in starts]
        boundaries.open_gaps(fan_out)


def assign_shards(
    df: DataFrame,
    num_shards: int,
    size: str,
    group: str,
    order: str,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, both zero-based and consecutive.

    Rows with the same ``group`` go to the same shard. Groups are sorted by their minimum ``order``,
    with ties broken by ``group``, and split into contiguous shards that minimise the maximum total
    ``size``. A shard is empty only if there are fewer groups than shards. A group is never
    collected into a single task.

    Null group keys form one group, null ``order`` values sort first, and a size that is null or
    below 1 counts as 1. Duplicate rows get adjacent slots. Existing columns are kept unless an
    output column has the same name; they pass through the sort, so drop large ones if only the
    assignment is needed. Empty input returns an empty DataFrame.
    """
    if num_shards < 1 or fan_out < 2:
        raise ValueError(
            f"need a shard and a fan-out of two at least, got {num_shards} and {fan_out}"
        )
    members = materialize(
        df.select(
            F.struct("*").alias("row"),
            F.greatest(F.col(size).cast("long"), F.lit(1)).alias("size"),
            F.col(group).alias("group"),
            F.col(order).alias("order"),
            F.monotonically_increasing_id().alias("copy"),
        )
    )
    group_stats = members.groupBy("group").agg(
        F.min("order").alias("first"),
        F.sum("size").alias("size"),
        F.count("*").alias("count"),
    )
    sum_exprs = {"rank": F.lit(1), "offset": F.col("size"), "members": F.col("count")}
    groups = materialize(running_totals(group_stats, ["first", "group"], **sum_exprs))
    shard_starts = _numbers(_shard_row_offsets(groups, num_shards, fan_out))

    ranked = lookup_join(
        members, groups.select("group", "rank"), ["group"], nulls_match=True
    )
    indexed = with_index(
        ranked.drop("group", "size"), ["rank", "order", "copy"], "place"
    )
    shard = F.size(F.filter(shard_starts, lambda start: start <= F.col("place"))) - 1
    row = (
        F.col("row")
        .withField("shard", shard)
        .withField("slot", F.col("place") - shard_starts[shard])
    )
    return indexed.select(row.alias("row")).select("row.*")


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write a new Parquet dataset partitioned by ``shard``, with file names in slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(folder)
