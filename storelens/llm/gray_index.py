"""Hamming-distance search in a Gray-order hierarchy, based on Tang et al., "HA-Index" (2015).

Neighbours in Gray order share many bits. Each node stores a ``mask`` of the bits common to all
fingerprints in its subtree, and their values as a ``pattern``. Masks only gain bits towards the
leaves, so if two nodes exceed the distance, every pair of their descendants can be pruned.

The top-level nodes are pages of bounded size. Spark generates candidate page pairs, and tasks
search each pair top-down. To limit the number of candidates per page, the hierarchy is built once
for each of the :class:`BlockPermutations`.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.operators.joins import lookup_join
from storelens.operators.ranking import with_index
from storelens.sources.scratch import materialize
from storelens.sources.shipping import ship_library

PAGE_SIZE = 1 << 15
PREFIX_BLOCKS = 2
_PAIR_BATCH_SIZE = 1 << 16

Level = tuple[np.ndarray, np.ndarray]
# (source offset, target offset, width) of a block, with offsets from the most significant bit.
BlockMove = tuple[int, int, int]


@dataclass(frozen=True)
class BlockPermutations:
    """Bit-block permutations such that two close fingerprints share a prefix in at least one.

    Of ``max_distance + front_blocks`` blocks, fingerprints within the distance match on at least
    ``front_blocks``, so each such combination is the prefix of one permutation. At distance 3, two
    blocks give ten permutations and a 25-bit prefix. Each prefix value then fills one page at about
    10^12 fingerprints.
    """

    max_distance: int
    front_blocks: int = PREFIX_BLOCKS

    def __post_init__(self) -> None:
        if (
            self.front_blocks < 1
            or not 0 <= self.max_distance <= 64 - self.front_blocks
        ):
            raise ValueError(f"64 bits can't be cut into these blocks: {self}")

    @property
    def front_bits(self) -> int:
        """The number of leading bits covered by the prefix blocks in every permutation."""
        return sum(sorted(self._widths())[: self.front_blocks])

    def codes(self, fingerprint: Column) -> Column:
        """Return an array of permuted fingerprints (codes), one per permutation."""
        return F.array(*(_permute_bits(fingerprint, moves) for moves in self._turns()))

    def restored(self, code: Column, permutation_id: Column) -> Column:
        """Invert the given permutation to recover the original fingerprint from ``code``."""
        inverses = (
            [(dst, src, width) for src, dst, width in moves] for moves in self._turns()
        )
        return F.array(*(_permute_bits(code, moves) for moves in inverses))[
            permutation_id
        ]

    def _widths(self) -> list[int]:
        num_blocks = self.max_distance + self.front_blocks
        return [(64 + block) // num_blocks for block in range(num_blocks)]

    def _turns(self) -> Iterator[list[BlockMove]]:
        blocks = list(zip(accumulate(self._widths(), initial=0), self._widths()))
        for prefix in combinations(blocks, self.front_blocks):
            src_offsets, widths = zip(
                *prefix, *(block for block in blocks if block not in prefix)
            )
            yield list(zip(src_offsets, accumulate(widths, initial=0), widths))


def _build_tree_levels(codes: np.ndarray, height: int) -> list[Level]:
    """Build ``(patterns, masks)`` for each level, bottom-up, by merging adjacent node pairs."""
    levels = [(codes, ~np.zeros_like(codes))]
    for _ in range(height):
        patterns, masks = levels[-1]
        left = np.arange(0, len(patterns), 2)
        right = np.minimum(left + 1, len(patterns) - 1)
        shared_mask = masks[left] & masks[right] & ~(patterns[left] ^ patterns[right])
        levels.append((patterns[left] & shared_mask, shared_mask))
    return levels


def find_close_pairs(
    left: np.ndarray, right: np.ndarray, max_distance: int, front_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield indices of code pairs within ``max_distance`` that share a ``front_bits`` prefix."""
    height = max(len(left), len(right)).bit_length()
    left_tree = _build_tree_levels(left, height)
    right_tree = _build_tree_levels(right, height)
    suffix_mask = np.uint64((1 << 64 - front_bits) - 1)
    stack = [(height - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        level, parents, other_parents = stack.pop()
        (patterns, masks), (other_patterns, other_masks) = (
            left_tree[level],
            right_tree[level],
        )
        nodes = (2 * parents[:, None] + [0, 0, 1, 1]).ravel()
        others = (2 * other_parents[:, None] + [0, 1, 0, 1]).ravel()
        is_valid = (nodes < len(patterns)) & (others < len(other_patterns))
        if left is right:
            is_valid &= nodes <= others
        nodes, others = nodes[is_valid], others[is_valid]

        diff_bits = (
            (patterns[nodes] ^ other_patterns[others])
            & masks[nodes]
            & other_masks[others]
        )
        is_close = (np.bitwise_count(diff_bits) <= max_distance) & (
            diff_bits <= suffix_mask
        )
        nodes, others = nodes[is_close], others[is_close]
        if level == 0:
            yield nodes, others
            continue
        for start in range(0, len(nodes), _PAIR_BATCH_SIZE):
            batch = slice(start, start + _PAIR_BATCH_SIZE)
            stack.append((level - 1, nodes[batch], others[batch]))


def _union_sets(roots: np.ndarray, nodes: np.ndarray, others: np.ndarray) -> None:
    """Merge the sets of each pair, leaving every entry of ``roots`` pointing at its root."""
    while (is_disjoint := roots[nodes] != roots[others]).any():
        nodes = roots[nodes[is_disjoint]]
        others = roots[others[is_disjoint]]
        np.minimum.at(roots, np.maximum(nodes, others), np.minimum(nodes, others))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _link_pages(
    batches: Iterator[pa.RecordBatch], max_distance: int, front_bits: int
) -> Iterator[pa.RecordBatch]:
    """Yield the edges of a spanning forest of close codes for each page pair or single page."""
    for batch in batches:
        for perm_id, page, other_page in zip(*batch.columns):
            codes = left = right = page.values.to_numpy().view(np.uint64)
            if other_page.is_valid:
                right = other_page.values.to_numpy().view(np.uint64)
                codes = np.concatenate([left, right])
            roots = np.arange(len(codes))
            for nodes, others in find_close_pairs(
                left, right, max_distance, front_bits
            ):
                _union_sets(roots, nodes, others + len(codes) - len(right))
            linked = np.flatnonzero(roots != np.arange(len(codes)))
            perm_ids = np.full(len(linked), perm_id.as_py(), np.int32)
            signed = codes.view(np.int64)
            yield pa.record_batch(
                [perm_ids, signed[linked], signed[roots[linked]]], ["turn", "a", "b"]
            )


def _permute_bits(code: Column, moves: Iterable[BlockMove]) -> Column:
    blocks = (
        F.shiftleft(
            F.shiftrightunsigned(F.shiftleft(code, src), 64 - width), 64 - dst - width
        )
        for src, dst, width in moves
    )
    return reduce(lambda acc, block: acc.bitwiseOR(block), blocks)


def _gray_rank(code: Column) -> Column:
    def xor_shift(rank: Column, shift: Column) -> Column:
        return rank.bitwiseXOR(F.call_function("shiftrightunsigned", rank, shift))

    return F.aggregate(F.lit([1, 2, 4, 8, 16, 32]), code, xor_shift)


def build_gray_pages(
    fingerprints: DataFrame, permutations: BlockPermutations, page_size: int
) -> DataFrame:
    """Build pages of ``codes`` sorted in Gray order for each block permutation (``turn``)."""
    codes = F.posexplode(permutations.codes(F.col("fingerprint"))).alias("turn", "code")
    entries = fingerprints.select(codes).withColumn("rank", _gray_rank(F.col("code")))
    prefix = F.shiftrightunsigned("code", 64 - permutations.front_bits)
    boundary_prefixes = F.array(F.min_by(prefix, "rank"), F.max_by(prefix, "rank"))
    return (
        with_index(entries, ["turn", "rank"], "place")
        .groupBy("turn", F.floor(F.col("place") / page_size).alias("page"))
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "code")))["code"].alias(
                "codes"
            ),
            F.bit_and("code").alias("pattern"),
            F.bitwise_not(F.bit_and("code").bitwiseXOR(F.bit_or("code"))).alias("mask"),
            F.array_distinct(boundary_prefixes).alias("rims"),
        )
    )


def candidate_page_pairs(pages: DataFrame, max_distance: int) -> DataFrame:
    """Return page pairs that may contain close codes.

    Pages are sorted, so only a page's first or last prefix can appear in another page.
    """
    boundaries = pages.select(
        "turn", F.explode("rims").alias("front"), "page", "pattern", "mask"
    )
    other_boundaries = boundaries.toDF(
        "turn", "front", "other", "other_pattern", "other_mask"
    )
    shared_mask = F.col("mask").bitwiseAND(F.col("other_mask"))
    diff_bits = (
        F.col("pattern").bitwiseXOR(F.col("other_pattern")).bitwiseAND(shared_mask)
    )
    return (
        boundaries.join(other_boundaries, ["turn", "front"])
        .filter(
            (F.col("page") < F.col("other")) & (F.bit_count(diff_bits) <= max_distance)
        )
        .select("turn", "page", "other")
    )


def hamming_links(
    fingerprints: DataFrame,
    max_distance: int,
    page_size: int = PAGE_SIZE,
    front_blocks: int = PREFIX_BLOCKS,
) -> DataFrame:
    """Return edges ``(a, b)`` connecting 64-bit ``fingerprint`` values within ``max_distance``.

    The edges form the same connected components as the full set of close pairs, but a task emits
    fewer edges than it has fingerprints, however densely they cluster. A task searches at most two
    pages at a time. ``page_size`` and ``front_blocks`` only affect performance.
    """
    permutations = BlockPermutations(max_distance, front_blocks)
    ship_library(fingerprints.sparkSession)
    unique_fingerprints = fingerprints.select("fingerprint").distinct()
    pages = materialize(build_gray_pages(unique_fingerprints, permutations, page_size))
    page_codes = pages.select("turn", "page", "codes")
    pairs = materialize(candidate_page_pairs(pages, max_distance))
    pair_codes = lookup_join(
        lookup_join(pairs, page_codes, ["turn", "page"]),
        page_codes.toDF("turn", "other", "other_codes"),
        ["turn", "other"],
    )
    candidates = pair_codes.unionByName(page_codes, allowMissingColumns=True)
    link_fn = partial(
        _link_pages, max_distance=max_distance, front_bits=permutations.front_bits
    )
    edges = candidates.select("turn", "codes", "other_codes").mapInArrow(
        link_fn, "turn int, a long, b long"
    )
    return edges.select(
        *[
            permutations.restored(F.col(name), F.col("turn")).alias(name)
            for name in "ab"
        ]
    )
