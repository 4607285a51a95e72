"""A Bloom filter stored as a small DataFrame, used to prune non-matching rows without a shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit, pmod

from forgeboard.operators.frames import all_not_null, quoted
from forgeboard.runtime.session import broadcast_limit

# Each filter row is a block of 64-bit words. A key sets one bit in each word of a single block.
_WORD_COLUMNS = [f"_word_{i}" for i in range(8)]
_BYTES_PER_BLOCK = 8 * (len(_WORD_COLUMNS) + 2)

# The false positive rate is about 1 in 50,000 at the target load and 3% at the maximum load.
_KEYS_PER_BLOCK = 16
_MAX_KEYS_PER_BLOCK = 64


@dataclass(frozen=True)
class KeyBloomFilter:
    """Bloom filter on non-null keys. Allows false positives only; follow it with an exact join."""

    keys: Sequence[str]
    n_blocks: int
    blocks: DataFrame

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> KeyBloomFilter | None:
        """Build a filter on ``keys``, or return None if it would exceed the broadcast limit."""
        max_blocks = broadcast_limit(df.sparkSession) // _BYTES_PER_BLOCK
        hashes = df.where(all_not_null(keys)).selectExpr(
            f"{_key_hash_sql(keys)} AS hash"
        )
        if (
            max_blocks <= 0
            or (n_keys := hashes.count()) > max_blocks * _MAX_KEYS_PER_BLOCK
        ):
            return None
        n_blocks = min(n_keys // _KEYS_PER_BLOCK + 1, max_blocks)
        words = [
            expr(f"bit_or({mask}) AS {word}")
            for word, mask in _bit_masks_sql("hash").items()
        ]
        # Shuffle before aggregating: with few keys per block in a task, partial blocks are larger.
        partitioned = hashes.withColumn(
            "_block", pmod("hash", lit(n_blocks))
        ).repartition("_block")
        return cls(keys, n_blocks, partitioned.groupBy("_block").agg(*words))

    def passing(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key might be in the filter."""
        return self._joined(df, "left_semi")

    def failing(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter, including null keys."""
        return self._joined(df, "left_anti")

    def _joined(self, df: DataFrame, how: str) -> DataFrame:
        hash_sql = _key_hash_sql(self.keys)
        conditions = [
            all_not_null(self.keys),
            f"pmod({hash_sql}, {self.n_blocks}) = _block",
            *[
                f"({word} & {mask}) <> 0"
                for word, mask in _bit_masks_sql(hash_sql).items()
            ],
        ]
        return df.join(broadcast(self.blocks), expr(" AND ".join(conditions)), how)


def _key_hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(map(quoted, keys))})"


def _bit_masks_sql(hash_sql: str) -> dict[str, str]:
    """Return SQL for each word's bit mask. Rehashing makes the masks independent of the block."""
    return {
        word: f"shiftleft(1L, int(shiftright(xxhash64({hash_sql}), {6 * i}) & 63))"
        for i, word in enumerate(_WORD_COLUMNS)
    }
