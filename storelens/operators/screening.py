"""Bloom filter for pruning rows that cannot match a set of keys, without shuffling those rows."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each key sets four bits in a single 64-bit word. The maximum filter size is 8 MB.
_BITS_PER_KEY = 4
_KEYS_PER_WORD = 4
_MIN_WORDS = 64
MOST_WORDS = 1 << 20


def bloom_might_contain(keys: DataFrame, key: str) -> Column:
    """Return a Bloom filter predicate for ``key`` being in ``keys``, with some false positives.

    Null keys compare equal. ``keys`` is counted eagerly. Beyond a few million keys, the filter
    reaches its maximum size and the false positive rate increases.
    """
    num_words = min(max(keys.count() // _KEYS_PER_WORD, _MIN_WORDS), MOST_WORDS)
    key_hash = F.xxhash64(key)
    one = F.lit(1).cast("long")
    bit_offsets = [
        F.shiftright(key_hash, 6 * n).bitwiseAND(63) for n in range(_BITS_PER_KEY)
    ]
    bits = [
        F.call_function("shiftleft", one, offset.cast("int")) for offset in bit_offsets
    ]
    mask = reduce(Column.bitwiseOR, bits)
    word_index = F.pmod(F.shiftright(key_hash, 6 * _BITS_PER_KEY), F.lit(num_words))
    zero_words = keys.sparkSession.range(num_words, numPartitions=1).select(
        "id", F.lit(0)
    )
    bitmap = (
        keys.select(word_index.alias("word"), mask.alias("bits"))
        .union(zero_words)
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
        .agg(F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"])
    )
    return bitmap.scalar()[word_index].bitwiseAND(mask) == mask
