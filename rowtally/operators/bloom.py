"""A blocked Bloom filter stored as a DataFrame of 64-bit words so it can be built and probed in parallel."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, expr, xxhash64

WORD_ROW_BYTES = 16


@dataclass(frozen=True)
class BloomLayout:
    """Each key sets `bits_per_key` bits in one of `words` words (Putze, Sanders and Singler, WEA 2007)."""

    words: int
    bits_per_key: int

    def locate(self, df: DataFrame, key: Column | str) -> DataFrame:
        """Add the word index (`word`) and bitmask (`own_bits`) for each row's key."""
        bit_exprs = [
            f"shiftleft(1L, int(shiftright(mixed, {6 * i}) & 63))"
            for i in range(self.bits_per_key)
        ]
        hashed_df = df.withColumn("hash", xxhash64(key)).withColumn(
            "mixed", xxhash64("hash")
        )
        # Keep `word` non-nullable, or Spark would evaluate the key again for a null check before the join.
        word_expr = f"coalesce(pmod(hash, {self.words}), 0) AS word"
        return hashed_df.selectExpr(
            "*", word_expr, f"{' | '.join(bit_exprs)} AS own_bits"
        ).drop("hash", "mixed")

    def build(self, df: DataFrame, key: Column | str) -> DataFrame:
        """Build the Bloom filter (`word`, `bits`) from the keys in `df`."""
        return (
            self.locate(df, key).groupBy("word").agg(bit_or("own_bits").alias("bits"))
        )


def might_contain() -> Column:
    """Test membership for `locate` output joined to a filter on `word`. False means the key is definitely absent."""
    return expr("coalesce(bits, 0) & own_bits = own_bits")
