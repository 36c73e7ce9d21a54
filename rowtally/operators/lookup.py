"""Many-to-one joins that choose a join strategy from measured sizes and salt hot keys to handle skew."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    expr,
    least,
    lit,
    pmod,
    spark_partition_id,
    when,
)

from rowtally.functions.cells import quoted
from rowtally.operators.bloom import WORD_ROW_BYTES, BloomLayout, might_contain
from rowtally.session import broadcast_threshold
from rowtally.sources.scratch import Staged, stage

# Keys with more rows than this are hot and are salted into slices of roughly this size.
SLICE_ROWS = 100_000
MAX_SLICES = 10_000
# Caps the broadcast list of hot keys. Any key beyond the cap has less than 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000
# Approximate number of rows sampled per slice when estimating key counts.
_PROBES_PER_SLICE = 100
# Above this load, a Bloom filter's false positive rate is too high to justify broadcasting it.
_MAX_KEYS_PER_WORD = 16


def lookup_join(
    rows: DataFrame,
    lookup_table: Staged,
    key: str,
    how: str = "inner",
    key_counts: DataFrame | None = None,
    balanced: bool = False,
) -> DataFrame:
    """Join `rows` to `lookup_table`, which has few rows per key; `how` is inner, left, left_semi or left_anti.

    If the lookup table's measured size is within the session's broadcast threshold, it is broadcast to avoid
    shuffling `rows`. Otherwise both sides are shuffled, and hot keys are salted unless the caller marks the
    rows as `balanced`. `key_counts` (`key`, `count`) gives the row count per key; if omitted, the counts are
    estimated in an extra pass over `rows`. They only affect skew handling, never the result.
    """
    if lookup_table.fits_broadcast:
        return rows.join(broadcast(lookup_table.df), key, how)
    hot_keys = (
        None
        if balanced
        else _find_hot_keys(
            _estimate_key_counts(rows, key) if key_counts is None else key_counts, key
        )
    )
    if hot_keys is None or not hot_keys.rows:
        return rows.join(lookup_table.df, key, how)

    # The hash spreads distinct rows and the partition id spreads duplicates; both are stable across task retries.
    salt_hash = F.hash(*map(quoted, rows.columns)).cast("long") + spark_partition_id()
    salted_rows = rows.join(broadcast(hot_keys.df), key, "left").withColumn(
        "salt", when(col("salts").isNull(), 0).otherwise(pmod(salt_hash, "salts"))
    )
    salted_lookup = lookup_table.df.join(
        broadcast(hot_keys.df), key, "left"
    ).withColumn("salt", expr("explode(sequence(0L, coalesce(salts, 1) - 1))"))
    return (
        salted_rows.drop("salts")
        .join(salted_lookup.drop("salts"), [key, "salt"], how)
        .drop("salt")
    )


def sparse_lookup_join(
    rows: DataFrame,
    lookup_table: Staged,
    key: str,
    key_counts: DataFrame | None = None,
    balanced: bool = False,
    how: str = "inner",
) -> DataFrame:
    """Run an inner or semi `lookup_join` where few rows match, applying a Bloom filter to reduce the shuffle."""
    candidates = (
        rows
        if lookup_table.fits_broadcast
        else bloom_prefilter(rows, lookup_table, key)
    )
    return lookup_join(candidates, lookup_table, key, how, key_counts, balanced)


def may_have_hot_keys(row_count: int) -> bool:
    """Return whether `row_count` is large enough for a hot key to exist."""
    return row_count > SLICE_ROWS


def prepare_lookup_inputs(
    summary: DataFrame, key: str, count_expr: str, condition: str
) -> tuple[Staged, DataFrame]:
    """Build the lookup table and key counts for `lookup_join` in one pass over a summary with one row per key.

    `condition` is the SQL filter for the keys to join, and `count_expr` is the SQL for a key's row count.
    Hot keys stay in the counts even if they fail the filter, since their rows are still shuffled.
    """
    staged = stage(summary.where(f"({condition}) OR {count_expr} > {SLICE_ROWS}"))
    return staged.narrowed(staged.df.where(condition)), staged.df.selectExpr(
        key, f"{count_expr} AS count"
    )


def bloom_prefilter(rows: DataFrame, lookup_table: Staged, key: str) -> DataFrame:
    """Drop most rows whose key is not in `lookup_table`, provided a Bloom filter of its keys can be broadcast."""
    num_words = min(
        lookup_table.rows // 4 + 1,
        broadcast_threshold(rows.sparkSession) // WORD_ROW_BYTES,
    )
    if num_words < 1 or lookup_table.rows > num_words * _MAX_KEYS_PER_WORD:
        return rows
    layout = BloomLayout(num_words, bits_per_key=3)
    # Temporarily rename the columns on both sides to avoid collisions with the Bloom filter's columns.
    temp_columns = [f"column_{position}" for position in range(len(rows.columns))]
    located = layout.locate(
        rows.toDF(*temp_columns), temp_columns[rows.columns.index(key)]
    )
    probed = located.join(
        broadcast(layout.build(lookup_table.df.select(key).toDF("key"), "key")), "word"
    )
    return probed.where(might_contain()).select(temp_columns).toDF(*rows.columns)


def _estimate_key_counts(rows: DataFrame, key: str) -> DataFrame:
    fraction = min(1.0, _PROBES_PER_SLICE / SLICE_ROWS)
    return (
        rows.sample(fraction, seed=0)
        .groupBy(key)
        .agg((count("*") / fraction).alias("count"))
    )


def _find_hot_keys(key_counts: DataFrame, key: str) -> Staged:
    hot_keys = (
        key_counts.where(col("count") > SLICE_ROWS)
        .orderBy(desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    return stage(
        hot_keys.select(
            key, least(ceil(col("count") / SLICE_ROWS), lit(MAX_SLICES)).alias("salts")
        )
    )
