"""Tests comparing minimax sharding with a dynamic programming reference."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from storelens.llm.queries import document_shards
from storelens.llm.sharding import assign_shards, write_shards
from tests.comparing import sorted_tuples
from tests.llm.texts import read_table_rows

ROWS = "id long, kind long, bytes long"


def min_shard_capacity(sizes, num_shards):
    prefix_sums = np.cumsum([0, *sizes])
    range_sums = np.where(
        prefix_sums[:, None] >= prefix_sums,
        prefix_sums[:, None] - prefix_sums,
        prefix_sums[-1],
    )
    min_capacities = prefix_sums
    for _ in range(num_shards - 1):
        min_capacities = np.maximum(min_capacities, range_sums).min(axis=1)
    return min_capacities[-1]


def validate_shard_sizes(assignments, num_shards):
    """Assert that the shard assignments are valid and optimal, and return the sorted shard sizes.

    Each assignment is an ``(order, group, size, shard, slot)`` tuple.
    """
    group_sizes = Counter()
    shard_by_group = {}
    slots_by_shard = defaultdict(list)
    shard_sizes = Counter()
    for _, group, size, shard, slot in sorted(assignments):
        group_sizes[group] += size
        shard_sizes[shard] += size
        slots_by_shard[shard].append(slot)
        assert shard_by_group.setdefault(group, shard) == shard
    assert list(shard_by_group.values()) == sorted(shard_by_group.values())
    assert sorted(shard_sizes) == list(range(min(num_shards, len(group_sizes))))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert max(shard_sizes.values()) == min_shard_capacity(
        group_sizes.values(), num_shards
    )
    return sorted(shard_sizes.values())


def test_query_produces_balanced_shards(spark, sample_dir):
    texts = {
        doc_id: text.encode()
        for doc_id, text in read_table_rows(sample_dir, "documents", "doc_id", "text")
    }
    actual = document_shards(spark, sample_dir).collect()
    assert sorted((*row[:4], row.grown_shard) for row in actual) == [
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes", None)
        for doc_id, text in sorted(texts.items())
    ]
    shard_sizes = validate_shard_sizes(
        [
            (row.doc_id, texts[row.doc_id], row.size, row.shard, row.slot)
            for row in actual
        ],
        24,
    )
    assert shard_sizes[0] > 0.75 * shard_sizes[-1]


@pytest.mark.parametrize(
    ("count", "shards", "fan_out"), [(600, 7, 6), (40, 9, 3), (5, 8, 2), (9, 1, 2)]
)
def test_shards_form_optimal_contiguous_partition(frame, count, shards, fan_out):
    rng = random.Random(count)
    rows = [
        (n, rng.randrange(count), int(rng.paretovariate(1.2) * 10))
        for n in range(count)
    ]
    sharded_df = assign_shards(
        frame(rows, ROWS), shards, "bytes", "kind", "id", fan_out
    )
    validate_shard_sizes(sorted_tuples(sharded_df), shards)


@pytest.mark.parametrize("hot", [range(100), range(200, 300)], ids=["first", "last"])
def test_hot_key_does_not_skew_other_shards(frame, hot):
    rows = [(n, -1 if n in hot else n, 10) for n in range(300)]
    sharded_df = assign_shards(frame(rows, ROWS), 11, "bytes", "kind", "id")
    assert validate_shard_sizes(sorted_tuples(sharded_df), 11) == [200] * 10 + [1000]


def test_edge_case_rows_are_assigned_slots_and_written_in_order(cluttered, tmp_path):
    rows = [
        (None, 7, None),
        (1, None, 0),
        (2, 8, 2),
        (2, 8, 2),
        (2, 9, 4),
        (5, None, 2),
    ]
    input_df = cluttered(rows, ROWS).withColumn("shard", F.lit("stale"))
    sharded_df = assign_shards(input_df, 3, "bytes", "kind", "id")
    assert sharded_df.columns == [*input_df.columns, "slot"]
    assert sorted_tuples(sharded_df, "shard", "slot", "id", "kind") == [
        (0, 0, None, 7),
        (0, 1, 1, None),
        (0, 2, 5, None),
        (1, 0, 2, 8),
        (1, 1, 2, 8),
        (2, 0, 2, 9),
    ]
    write_shards(sharded_df, str(tmp_path / "out"))
    files = sorted(tmp_path.glob("out/shard=0/*.parquet"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == [0, 1, 2]


def test_handles_empty_input_and_rejects_zero_shards(frame):
    assert assign_shards(frame([], ROWS), 3, "bytes", "kind", "id").collect() == []
    with pytest.raises(ValueError, match="need a shard"):
        assign_shards(frame([], ROWS), 0, "bytes", "kind", "id")
