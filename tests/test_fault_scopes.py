"""Tests that faults injected into synthetic visits are detected with the correct groups and date ranges."""

from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pytest

from rowtally.learning.fault_scopes import (
    evidence,
    find_fault_scopes,
    find_best_interval,
)
from tests.support import assert_same_rows


def day(offset):
    return date(2023, 1, 1) + timedelta(offset)


def visits(spark):
    """Generate one visit per site and day for 10 sites and 200 days. Site 0 and the last day are null."""
    return spark.range(2_000).selectExpr(
        "nullif(id % 10, 0) AS place",
        "date_add(DATE '2023-01-01', int(nullif(id div 10, 199))) AS day",
        "concat('n', id) AS name",
        "id AS hits",
    )


def make_changed_pairs(source_df, name="name", hits="hits"):
    pairs_df = source_df.selectExpr(
        "struct(*) AS source",
        f"struct(place, day, {name} AS name, {hits} AS hits) AS target",
    )
    return pairs_df.where("source != target")


def test_table_wide_fault_has_no_scope_and_empty_input_returns_no_rows(spark):
    source_df = visits(spark)
    scopes_df = find_fault_scopes(
        make_changed_pairs(source_df, name="upper(name)"), source_df, "place", "day"
    )
    assert_same_rows(
        scopes_df,
        [("name", "upper-case", "scattered", None, None, None, 2_000, 2_000, 1.0)],
    )
    assert find_fault_scopes(
        make_changed_pairs(source_df.limit(0)), source_df.limit(0), "place", "day"
    ).isEmpty()


@pytest.mark.parametrize("seed", range(10))
def test_best_interval_evidence_approximates_brute_force_on_noisy_data(seed):
    rng = np.random.default_rng(seed)
    row_counts = rng.integers(5, 40, 80)
    fault_rates = np.full(80, 0.01)
    fault_rates[seed * 5 : seed * 6 + 5] = rng.uniform(0.2, 1)
    hits = rng.binomial(row_counts, fault_rates)
    totals = int(hits.sum()), int(row_counts.sum())
    max_evidence = max(
        evidence(hits[a:b].sum(), row_counts[a:b].sum(), *totals)
        for a, b in combinations(range(81), 2)
    )
    assert find_best_interval(hits, row_counts, *totals).evidence == pytest.approx(
        max_evidence, rel=0.01
    )
