"""Exact set membership as a column expression, using a Bloom filter cascade over a known universe of keys.

See Larisch et al., "CRLite" (2017). The first level stores the member keys, the second stores the first level's
false positives, the third stores the members that pass the second, and so on until no false positives remain.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    bit_or,
    col,
    explode,
    expr,
    floor,
    getbit,
    lit,
    pmod,
    split,
    xxhash64,
)

from grantbook.workspace import write_scratch_table

_MAX_HASHES = 8
_WORD_BITS = 64


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored as 64-bit ``words``, with one hash function for each of the ``seeds``."""

    words: list[int]
    seeds: range

    @classmethod
    def of(
        cls, keys_df: DataFrame, num_keys: int, error_rate: float, level: int
    ) -> BloomFilter:
        """Build a filter for ``num_keys`` keys. Bits are set on the executors; only aggregated words are collected."""
        num_hashes = min(_MAX_HASHES, max(1, round(-math.log2(error_rate))))
        num_bits = -num_hashes * num_keys / math.log(1 - error_rate ** (1 / num_hashes))
        words = [0] * math.ceil(num_bits / _WORD_BITS)
        bloom = cls(words, range(level * _MAX_HASHES, level * _MAX_HASHES + num_hashes))
        positions_df = keys_df.select(
            explode(array(*bloom._positions(col("key")))).alias("position")
        )
        set_bits = bit_or(expr(f"shiftleft(1L, cast(position % {_WORD_BITS} as int))"))
        for index, word in (
            positions_df.groupBy(_word_index(col("position"))).agg(set_bits).collect()
        ):
            words[index] = word
        return bloom

    def may_hold(self, key: Column) -> Column:
        """Check whether ``key`` might be in the filter. False positives are possible; false negatives are not."""
        # A single string that Catalyst constant-folds into an array is far cheaper to build than one literal per word.
        words = split(lit(",".join(map(str, self.words))), ",").cast("array<bigint>")
        probes = (
            getbit(words[_word_index(pos)], (pos % _WORD_BITS).cast("int")) == 1
            for pos in self._positions(key)
        )
        return reduce(and_, probes)

    def _positions(self, key: Column) -> list[Column]:
        return [
            pmod(xxhash64(lit(seed), key), lit(len(self.words) * _WORD_BITS))
            for seed in self.seeds
        ]


def _word_index(position: Column) -> Column:
    return floor(position / _WORD_BITS).cast("int")


@dataclass(frozen=True)
class BloomCascade:
    """A sequence of Bloom filters that alternate between member and non-member keys."""

    levels: list[BloomFilter]

    @classmethod
    def of(
        cls, members_df: DataFrame, universe_df: DataFrame, error_rate: float = 1 / 64
    ) -> BloomCascade:
        """Build a cascade for the distinct keys in ``members_df``, given every key to be queried in ``universe_df``.

        Both need a ``key`` column. The first level is sized to allow about as many false positives as members, so the
        size scales with the member count and barely with the universe. Only keys that pass that level are shuffled.
        """
        num_keys = members_df.count()
        if not num_keys:
            return cls([])
        universe_size = universe_df.agg(approx_count_distinct("key")).first()[0]
        levels = [
            BloomFilter.of(
                members_df,
                num_keys,
                min(error_rate, num_keys / max(universe_size, 1)),
                0,
            )
        ]
        candidates_df = universe_df.filter(levels[0].may_hold(col("key"))).distinct()
        include_df = write_scratch_table(
            candidates_df.join(members_df, "key", "left_anti"), "false-positives"
        )
        exclude_df = members_df
        while num_keys := include_df.count():
            levels.append(BloomFilter.of(include_df, num_keys, error_rate, len(levels)))
            include_df, exclude_df = (
                write_scratch_table(
                    exclude_df.filter(levels[-1].may_hold(col("key"))),
                    "false-positives",
                ),
                include_df,
            )
        return cls(levels)

    def holds(self, key: Column) -> Column:
        """Check whether ``key`` is a member. The result is exact only for keys in the universe."""
        is_member = lit(False)
        for level in reversed(self.levels):
            is_member = level.may_hold(key) & ~is_member
        return is_member
