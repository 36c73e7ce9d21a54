import random
from dataclasses import replace
from fractions import Fraction

import pytest

from rowtally.operators import crowded, set_join
from rowtally.operators.minhash import search_bands
from rowtally.operators.set_join import match_sides, prepare_sides
from rowtally.operators.token_order import (
    find_frequent_tokens,
    order_tokens,
    stage_sets,
)
from rowtally.plans.set_index import SetIndex
from rowtally.sources.scratch import stage
from tests.model import jaccard
from tests.support import assert_same_rows, collect_rows

SCHEMA = "side string, id long, tokens array<string>"


def random_sets(seed: int) -> list[set[str]]:
    """Generate sets of 0 to 14 tokens from a small, skewed vocabulary, plus near-duplicates differing by one token."""
    rng = random.Random(seed)
    vocabulary = ["", *"abcdefghijklmnopqrstuvw"]
    weights = [1 / rank for rank in range(1, 25)]
    sets = [
        set(rng.choices(vocabulary, weights, k=rng.randrange(15))) for _ in range(130)
    ]
    return sets + [{f"{seed}-{i}", "p", "q", "r"} for i in range(25)]


def make_sets_df(spark, source: list[set], target: list[set]):
    sides = {"source": source, "target": target}
    return spark.createDataFrame(
        [(side, n, sorted(s)) for side in sides for n, s in enumerate(sides[side])],
        SCHEMA,
    )


def brute_force(source: list[set], target: list[set], threshold: float) -> list[tuple]:
    return [
        (i, j, len(left & right), float(jaccard(left, right)))
        for i, left in enumerate(source)
        for j, right in enumerate(target)
        if jaccard(left, right) >= Fraction(str(threshold))
    ]


def test_best_match_search_avoids_all_pairs_in_large_near_duplicate_group(spark):
    sets_df = spark.range(120_000).selectExpr(
        "if(id % 2 = 0, 'source', 'target') AS side",
        "id",
        "array(string(id), 'test', 'do', 'not', 'use') AS tokens",
    )
    matches = match_sides(sets_df)
    assert (
        matches.crowded.pairs.count() < 10 and matches.connections().count() <= 120_000
    )
    counts_df = matches.best_partners().groupBy("side", "partner_id", "jaccard").count()
    assert_same_rows(
        counts_df, [("source", 1, 4 / 6, 60_000), ("target", 0, 4 / 6, 60_000)]
    )


def test_lsh_search_maintains_recall_when_one_small_set_has_many_matches(spark):
    common_tokens = {f"common-{k}" for k in range(5)}
    source = [common_tokens, *[{f"{n}-{k}" for k in range(10)} for n in range(4_000)]]
    target = [{f"{n}-{k}" for k in range(1, 11)} for n in range(4_000)]
    target += [common_tokens | {f"own-{n}-{k}" for k in range(5)} for n in range(1_000)]
    pairs_df = search_bands(
        *prepare_sides(make_sets_df(spark, source, target)), 0.5, miss_rate=0.02
    ).pairs()
    counts = dict(collect_rows(pairs_df.groupBy("jaccard").count()))
    assert counts[9 / 11] >= 0.99 * 4_000 and sum(counts.values()) >= 0.9 * 5_000


def test_splits_token_that_becomes_hot_after_frequencies_are_computed(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(crowded, "BUCKET_POSTINGS", 1_000)
    skewed_counts = []
    original_fn = set_join.match_crowded
    monkeypatch.setattr(
        set_join,
        "match_crowded",
        lambda df, t: skewed_counts.append(df.count()) or original_fn(df, t),
    )
    sets_df = spark.range(3_001).selectExpr(
        "id", "if(id = 0, array('new'), array('new', string(id))) AS tokens"
    )
    ordered_df = stage_sets(
        order_tokens(sets_df, stage(find_frequent_tokens(sets_df.limit(0))))
    )
    index = SetIndex(spark, str(tmp_path), 0.5)
    index.update(0, ordered_df.where("id = 0"))
    assert index.best_partners(ordered_df.where("id > 0")).count() == 3_001
    assert skewed_counts == [3_001]
