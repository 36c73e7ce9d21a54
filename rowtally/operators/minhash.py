"""Approximate similarity join using seeded MinHash LSH (Broder, 1997; Indyk and Motwani, 1998).

Each set gets one posting per band, bucketed by `HASHES_PER_BAND` MinHash values. Two sets with Jaccard index J share
no bucket in any of b bands with probability (1 - J^HASHES_PER_BAND)^b. Whether a pair is found depends only on the
two sets, not on the table size. Candidate pairs are verified exactly, even in hot buckets.

Unlike in the exact search, the number of postings does not grow with set size. For sets of about a dozen tokens,
the exact search produces fewer postings and is the better choice.
"""

import math

from pyspark.sql import functions as F

from rowtally.functions.similarity import threshold_to_fraction
from rowtally.operators.set_join import Matches, union_sides, search_postings
from rowtally.operators.token_order import OrderedSets

HASHES_PER_BAND = 2


def required_bands(threshold: float, miss_rate: float) -> int:
    """Return the minimum number of bands for a false negative rate of at most `miss_rate` at the threshold."""
    if not 0 < miss_rate < 1:
        raise ValueError(f"A miss rate must lie between 0 and 1, not {miss_rate}")
    return (
        1
        if threshold == 1
        else math.ceil(math.log(miss_rate) / math.log1p(-(threshold**HASHES_PER_BAND)))
    )


def search_bands(
    source: OrderedSets,
    target: OrderedSets,
    threshold: float,
    miss_rate: float,
    seed: int = 0,
) -> Matches:
    """Find similar pairs and their exact Jaccard index. Each is found with probability at least 1 - `miss_rate`."""
    threshold_fraction = threshold_to_fraction(threshold)
    num_bands = required_bands(threshold, miss_rate)

    def build_bucket_expr(band: int) -> str:
        min_hashes = [
            f"array_min(transform(tokens, t -> xxhash64({seed}L, {band}, {n}, t)))"
            for n in range(HASHES_PER_BAND)
        ]
        return f"xxhash64({', '.join(min_hashes)})"

    postings = union_sides(source, target).selectExpr(
        *(
            "side",
            "id",
            "size",
            "bits",
            "tokens AS rest",
            "0 AS shared",
            "size AS span",
            "size AS reach",
        ),
        f"explode_outer(array({', '.join(map(build_bucket_expr, range(num_bands)))})) AS bucket",
        "true AS frequent",
    )
    source, target = (
        side.with_postings_of(num_bands * (8 * side.tokens + 80 * side.count))
        for side in (source, target)
    )
    return search_postings(postings, source, target, threshold_fraction)
