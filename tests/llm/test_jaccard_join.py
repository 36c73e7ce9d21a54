import random
from fractions import Fraction
from itertools import combinations

import pytest

from rowtally.llm import queries
from rowtally.llm.jaccard_join import JaccardJoin
from rowtally.operators import components
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    generate_text,
    with_clashing_columns,
    words_of,
)
from tests.support import (
    assert_same_as_sql,
    assert_same_rows,
    connect_duckdb,
    collect_rows,
)


def shingles(text, width):
    words = words_of(text, lower=True)
    return frozenset(
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, min(len(words), 1)))
    )


def is_similar(left, right, threshold):
    return bool(left) and Fraction(len(left & right), len(left | right)) >= Fraction(
        str(threshold)
    )


def brute_force(texts, width, threshold):
    shingle_sets = [shingles(text, width) for text in texts]
    clusters = [{n} for n in range(len(texts))]
    for a, b in combinations(range(len(texts)), 2):
        if clusters[a] is not clusters[b] and is_similar(
            shingle_sets[a], shingle_sets[b], threshold
        ):
            for member in (merged := clusters[a] | clusters[b]):
                clusters[member] = merged
    return [
        (
            n,
            len(ngrams),
            min(members),
            len(members),
            shingle_sets.count(ngrams) if ngrams else 1,
            n == min(members),
        )
        for n, (ngrams, members) in enumerate(zip(shingle_sets, clusters))
    ]


def make_near_duplicate_texts():
    """Generate short, small-vocabulary texts with a wide range of similarities, plus a chain of successive edits."""
    rng = random.Random(0)
    chain = [generate_text(1, 60)]
    for step in range(15):
        chain.append(edited(chain[-1], step, 2))
    short_texts = [
        " ".join(rng.choices("abcdefghijklmnOPQRSTUVWXYZ", k=rng.randint(1, 12)))
        for _ in range(200)
    ]
    return [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *short_texts, *chain, *short_texts[:20]]


@pytest.mark.parametrize(("width", "threshold"), [(1, 0.5), (2, 0.8)])
def test_components_match_brute_force(spark, width, threshold):
    texts = make_near_duplicate_texts()
    join = JaccardJoin(documents(spark, texts), width, threshold)
    assert_same_rows(join.components(), brute_force(texts, width, threshold))


def test_documents_sharing_a_prefix_are_linked_only_if_similar(spark):
    # The first four texts share their rarest words, and thus their prefix. The rest make the other words frequent.
    suffixes = [" ".join(f"{letter}{n}" for n in range(7)) for letter in "xy"]
    texts = [f"p q r {suffixes[0]}", f"p q r {suffixes[1]}"]
    texts += [text.replace("x6", "z").replace("y6", "z") for text in texts]
    texts += [
        f"{generate_text(seed, 40)} z {suffixes[0]} {suffixes[1]}" for seed in range(6)
    ]
    expected = brute_force(texts, 1, 0.8)
    assert [row[2] for row in expected[:4]] == [0, 1, 0, 1]
    assert_same_rows(
        JaccardJoin(documents(spark, texts), 1, 0.8).components(), expected
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_verification(spark, monkeypatch):
    pair_counts, verify = [], JaccardJoin._verified
    monkeypatch.setattr(
        JaccardJoin,
        "_verified",
        lambda join, pairs: pair_counts.append(pairs.rows) or verify(join, pairs),
    )
    original = generate_text(0, 200)
    texts = [original, *[edited(original, seed, 1 + seed % 3) for seed in range(1_500)]]
    assert set(
        collect_rows(
            JaccardJoin(documents(spark, texts)).components().select("component_id")
        )
    ) == {(0,)}
    assert sum(pair_counts) < 2 * len(texts)


def test_keeps_one_row_per_component_with_all_columns(spark):
    long_text = generate_text(0, 150_000)
    text = generate_text(1, 50)
    partial_overlap = f"{long_text[:500_000]} {generate_text(2, 70_000)}"
    rows = [
        (5, long_text),
        (4, edited(long_text, 0, 100)),
        (6, partial_overlap),
        (None, text),
        (9, text),
        (9, text),
    ]
    rows += [
        (None, "no id"),
        (None, "NO ID"),
        (9, "another text"),
        (1, None),
        (2, None),
        (3, ""),
        (3, ""),
    ]
    docs = with_clashing_columns(
        documents(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows])
    )
    join = JaccardJoin(docs)
    assert_same_rows(
        join.representatives(),
        [row for n, row in enumerate(collect_rows(docs)) if n not in (0, 3, 5, 7)],
    )
    component_ids = [4, 4, 6, 9, 9, 9, None, None, 9, 1, 2, 3, 3]
    assert_same_rows(
        join.components().select("doc_id", "component_id"),
        zip([doc_id for doc_id, _ in rows], component_ids),
    )


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin(documents(spark, [])).components().isEmpty()


def test_query_matches_reference_sql(spark, folder):
    result = queries.near_duplicate_components(spark, folder)
    assert (
        assert_same_as_sql(
            result, connect_duckdb(folder), queries.NEAR_DUPLICATE_COMPONENTS_SQL
        )
        > 0
    )
