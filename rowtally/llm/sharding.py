"""Uniform random shuffle into exactly sized shards, using a single exchange (Gustedt, 2008).

The input is split into *blocks* and each shard into *segments*, all of known size. The communication matrix holds
the number of rows each block sends to each segment. It is sampled from the multivariate hypergeometric distribution
induced by a uniform permutation. Each block randomly assigns its rows to segments according to those counts, and
each segment permutes the rows it receives.

The full matrix is never materialized. Segment sizes are split by recursively bisecting the range of blocks, with
each sample seeded by the range being split. A task computes only the splits on the path to its own block.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from rowtally.llm.arrays import run_offsets, to_numpy
from rowtally.llm.corpus import assign_row_ids
from rowtally.operators.ordering import position_in_partition


def shuffle_into_shards(
    df: DataFrame,
    num_shards: int,
    seed: int = 0,
    block_rows: int = 65_536,
    segment_rows: int = 50_000,
) -> DataFrame:
    """Return (`shard`, `slot`, `row`), assigning each input row to exactly one uniformly random position.

    Shard sizes differ by at most one row, and each shard's slots are consecutive from 0. Each output partition
    holds a sorted, contiguous range of at most `segment_rows` slots from one shard, so it can be written
    directly. The result is deterministic for the same input files and seed on any cluster.

    Assignment is independent of row values: nulls, texts of any length and duplicates are treated like any other
    row, so heavy duplication cannot cause skew. With fewer rows than shards, the trailing shards are empty.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    corpus = assign_row_ids(df)
    segments_per_shard = max(1, math.ceil(corpus.rows / num_shards / segment_rows))
    matrix = CommunicationMatrix(
        corpus.rows, block_rows, num_shards, segments_per_shard, seed
    )

    @arrow_udf("segment int, first_slot long")
    def assign_segments(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        first_slots = matrix.slot_bounds()[:, :-1].ravel()
        cached_block = None
        assignments = None
        for row_ids in batches:
            blocks, positions = np.divmod(to_numpy(row_ids), block_rows)
            segments = np.empty(len(blocks), np.int32)
            for start, stop in pairwise(run_offsets(blocks)):
                if blocks[start] != cached_block:
                    cached_block = blocks[start]
                    assignments = matrix.deal(int(blocks[start]))
                segments[start:stop] = assignments[positions[start:stop]]
            yield pa.StructArray.from_arrays(
                [segments, first_slots[segments]], ["segment", "first_slot"]
            )

    shuffled_df = (
        corpus.df.withColumn("to", assign_segments("row_id"))
        .repartitionById(num_shards * segments_per_shard, col("to.segment"))
        .sortWithinPartitions(xxhash64(lit(seed), "row_id"), "row_id")
    )
    slot = col("to.first_slot") + position_in_partition(monotonically_increasing_id())
    return shuffled_df.select(
        expr(f"int(to.segment div {segments_per_shard}) AS shard"),
        slot.alias("slot"),
        "row",
    )


@dataclass(frozen=True)
class CommunicationMatrix:
    """Row counts sent from each block to each segment, computed one block at a time."""

    rows: int
    block_rows: int
    shards: int
    segments_per_shard: int
    seed: int

    def slot_bounds(self) -> np.ndarray:
        """Return the slot boundaries of the segments in each shard."""
        shard_sizes = self.rows // self.shards + (
            np.arange(self.shards) < self.rows % self.shards
        )
        return (
            np.outer(shard_sizes, np.arange(self.segments_per_shard + 1))
            // self.segments_per_shard
        )

    def row(self, block: int) -> np.ndarray:
        """Return the number of rows that `block` sends to each segment."""
        counts = np.diff(self.slot_bounds()).ravel()
        start = 0
        end = math.ceil(self.rows / self.block_rows)
        while end - start > 1:
            mid = (start + end) // 2
            rng = np.random.default_rng([self.seed, start, end])
            left_counts = draw_without_replacement(
                rng, counts, (mid - start) * self.block_rows
            )
            start, end, counts = (
                (start, mid, left_counts)
                if block < mid
                else (mid, end, counts - left_counts)
            )
        return counts

    def deal(self, block: int) -> np.ndarray:
        """Return the randomly assigned destination segment of each row in `block`."""
        counts = self.row(block)
        rng = np.random.default_rng([self.seed, block, block + 1])
        return rng.permutation(np.repeat(np.arange(len(counts)), counts))


def draw_without_replacement(
    rng: np.random.Generator, population_counts: np.ndarray, sample_size: int
) -> np.ndarray:
    """Draw a multivariate hypergeometric sample without NumPy's population limit of one billion.

    Items are added to or removed from the sample with equal probability until it reaches `sample_size`. Every step
    is unbiased, so all subsets of that size are equally likely. Each step cuts the size error to about its square root.
    """
    sample_counts = np.zeros_like(population_counts)
    while delta := sample_size - sample_counts.sum():
        pool = population_counts - sample_counts if delta > 0 else sample_counts
        sample_counts += np.sign(delta) * rng.binomial(pool, abs(delta) / pool.sum())
    return sample_counts
