"""A blocked Bloom filter (Putze, Sanders and Singler, 2007), built and probed by Spark functions.

The filter size is capped at the broadcast limit, regardless of the number of keys. Once capped, its
false positive rate rises, so a probe must be followed by an exact join.
"""

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corkwise.session import max_broadcast_bytes
from corkwise.sources.scratch import scratch_table

# A block is one cache line, and each key sets one bit in each of its 64-bit words.
_BLOCK_WORDS = [f"word_{i}" for i in range(8)]
_BLOCK_ROW_BYTES = 8 * (len(_BLOCK_WORDS) + 2)


class BlockedBloomFilter:
    """A Bloom filter stored as a table of blocks. Allows false positives but no false negatives."""

    def __init__(self, keys_df: DataFrame, key: str, bits_per_key: float = 16):
        self.key = key
        target_blocks = math.ceil(
            keys_df.count() * bits_per_key / (64 * len(_BLOCK_WORDS))
        )
        max_blocks = max_broadcast_bytes(keys_df.sparkSession) // _BLOCK_ROW_BYTES
        self.n_blocks = max(1, min(target_blocks, max_blocks))
        word_aggs = [F.bit_or(bit).alias(word) for word, bit in self._bits().items()]
        self.blocks = scratch_table(
            keys_df.groupBy(self._block().alias("block")).agg(*word_aggs)
        )

    def probe(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the boolean column `output_col`, which is false only if the key is not in the set."""
        is_set = [
            F.col(word).bitwiseAND(bit) != 0 for word, bit in self._bits().items()
        ]
        might_contain = reduce(operator.and_, is_set, F.col(self.key).isNotNull())
        joined_df = df.join(
            F.broadcast(self.blocks), self._block() == F.col("block"), "left"
        )
        return joined_df.select(
            *df.columns, might_contain.eqNullSafe(True).alias(output_col)
        )

    def _block(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.n_blocks))

    def _bits(self) -> dict[str, Column]:
        # Only the low six bits of a shift amount are used, so each word takes six bits of the hash.
        shift_template = (
            f"int(shiftrightunsigned(xxhash64(1, `{self.key}`), {{}}) & 63)"
        )
        return {
            word: F.expr(f"shiftleft(1L, {shift_template.format(6 * i)})")
            for i, word in enumerate(_BLOCK_WORDS)
        }
