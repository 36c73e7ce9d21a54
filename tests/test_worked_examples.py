"""Tests on small synthetic tables with manually computed expected results."""

import hashlib
from decimal import Decimal
from math import nan

import pytest
from pyspark.sql.functions import col

from rowtally.functions.similarity import cell_facts
from rowtally.operators import edits, exact
from rowtally.operators.balance import reconcile_amounts
from rowtally.operators.classify import threshold_sweep
from rowtally.operators.locate import match_rates
from rowtally.operators.profile import value_frequency_diff
from rowtally.operators.references import find_broken_references
from rowtally.operators.similar import SimilarityGraph, find_similar_row_pairs
from rowtally.operators.trend import discrepancy_trend
from tests.support import assert_same_rows

RESULT_SCHEMA = "site int, code string, reading double, flags array<string>"
SOURCE_ONLY_ROW = (2, "lost", 0.5, ["h", "h"])
SOURCE = [
    *[(1, "a", nan, [])] * 2,
    (1, "b,c", None, None),
    (None, "x", 1.0, ["h", None]),
    SOURCE_ONLY_ROW,
]
TARGET = [
    (1, "a", nan, None),
    (1, "b", None, ["c"]),
    *[(None, "x", 1.0, ["h", None])] * 3,
    (3, "new", None, []),
]


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


def make_dataframes(spark, schema: str, *tables: list):
    return [spark.createDataFrame(rows, schema).coalesce(1).cache() for rows in tables]


@pytest.fixture(scope="module")
def results(spark):
    return make_dataframes(spark, RESULT_SCHEMA, SOURCE, TARGET)


@pytest.fixture(scope="module")
def token_lists(spark):
    """Return source and target token strings with Jaccard scores that fall exactly on the test thresholds.

    `a_b_c` ties between two targets at 0.5 and matches a third at 0.4. `k_l_m` matches one target at 0.4.
    """
    source = ["a_b_c", "a_b_c", "k_l_m", "p_q", "p_q_z", "s_t_u", None]
    target = ["a_b_y", "a_b_x", "a_b_d_e", "k_l_v_w", "p_q_r"]
    return make_dataframes(spark, "tokens string", list(zip(source)), list(zip(target)))


@pytest.fixture(scope="module")
def pairs(spark):
    rows = [
        ((1, "Ann", nan, []), (1, "ANN", nan, None)),
        ((2, "Ann", 1.0, []), (2, "ANN", 1.0, None)),
        ((3, "a b", None, ["h"]), (3, " ab", nan, ["h"])),
        ((41, "long", 2.0, ["h"]), (4, "", 2.0, ["h", None])),
    ]
    return make_dataframes(
        spark, f"source struct<{RESULT_SCHEMA}>, target struct<{RESULT_SCHEMA}>", rows
    )[0]


def test_duplicate_counts_are_compared_by_serialized_row(results):
    assert_same_rows(
        exact.copy_count_diff(*results),
        [(md5("1,a,NaN"), 2, 1, -1), (md5("x,1.0,h"), 1, 3, 2)],
    )


def test_fingerprints_collide_on_empty_vs_null_arrays_and_embedded_delimiters(results):
    assert_same_rows(
        exact.fingerprint_collisions(*results),
        [(md5("1,a,NaN"), 2, 2, 1), (md5("1,b,c"), 2, 1, 1)],
    )


def test_value_frequencies_count_nulls_nan_and_array_elements(results):
    readings = [("NaN", 2, 1, -1), (None, 1, 2, 1), ("1.0", 1, 3, 2), ("0.5", 1, 0, -1)]
    expected = [
        *[("reading", *row) for row in readings],
        ("flags", None, 1, 3, 2),
        ("flags", "c", 0, 1, 1),
    ]
    assert_same_rows(value_frequency_diff(*results, ["reading", "flags"]), expected)


def test_match_rates_include_null_and_one_sided_groups(results):
    expected = [
        (1, 3, 2, 0, 0, 1.0),
        (None, 1, 3, 0, 0, 1.0),
        (2, 1, 0, 1, 0, 0.0),
        (3, 0, 1, 0, 1, None),
    ]
    assert_same_rows(match_rates(*results, col("site")), expected)


def test_trend_classifies_discrepancies_as_resolved_persisting_or_new(spark, results):
    (new_target,) = make_dataframes(
        spark, RESULT_SCHEMA, [*TARGET[1:], SOURCE_ONLY_ROW]
    )
    expected = [("source", "2,lost,0.5,h,h", "resolved"), ("source", "1,a,NaN", "new")]
    expected.append(("target", "3,new", "persisting"))
    assert_same_rows(
        discrepancy_trend(*results, new_target),
        [(side, md5(text), trend) for side, text, trend in expected],
    )


def test_threshold_sweep_includes_scores_equal_to_threshold(token_lists):
    expected = [(40, 5, 5, 2, 0), (50, 4, 3, 3, 2), (60, 1, 1, 6, 4), (70, 0, 0, 7, 5)]
    assert_same_rows(threshold_sweep(*token_lists, [40, 50, 60, 70]), expected)


def test_near_misses_pair_only_unmatched_rows_and_ties_resolve_to_first_match(
    token_lists,
):
    graph = SimilarityGraph.of(*token_lists)
    assert_same_rows(graph.near_misses(0.4), [("k_l_m", "k_l_v_w", 0.4)])
    expected = [("a_b_c", "a_b_x", 0.5, "both"), ("a_b_c", "a_b_y", 0.5, "target")]
    expected += [("p_q", "p_q_r", 2 / 3, "both"), ("p_q_z", "p_q_r", 0.5, "source")]
    assert_same_rows(graph.best_partners(), expected)


def test_cells_match_on_nan_and_empty_arrays_but_not_on_null_or_across_columns(spark):
    source = [
        (1, "a", nan, []),
        (2, "b", None, ["h"]),
        (3, "c", 1.0, ["x"]),
        (4, "5", None, None),
    ]
    target = [
        (1, "z", nan, []),
        (2, "b", None, ["g"]),
        (3, "c", None, ["y"]),
        (5, "4", None, None),
    ]
    result = find_similar_row_pairs(
        *make_dataframes(spark, RESULT_SCHEMA, source, target), tokenizer=cell_facts
    )
    assert_same_rows(
        result, [(source[0], target[0], 3, 0.6), (source[1], target[1], 2, 0.5)]
    )


def test_changed_cells_and_top_substitutions(pairs):
    cells = [
        *[("code", "Ann", "ANN"), ("flags", "[]", None)] * 2,
        ("code", "a b", " ab"),
        ("reading", None, "NaN"),
    ]
    cells += [("site", "41", "4"), ("code", "long", ""), ("flags", "[h]", "[h, null]")]
    assert_same_rows(edits.changed_cells(pairs).drop("source", "target"), cells)
    substitutions = [
        ("code", 1, "Ann", "ANN", 2),
        ("code", 2, "a b", " ab", 1),
        ("reading", 1, None, "NaN", 1),
    ]
    substitutions += [
        ("flags", 1, "[]", None, 2),
        ("flags", 2, "[h]", "[h, null]", 1),
        ("site", 1, "41", "4", 1),
    ]
    assert_same_rows(edits.top_substitutions(pairs, per_column=2), substitutions)


def test_counts_change_kinds_and_patterns(pairs):
    kinds = [
        ("code", "letter_case", 2),
        ("code", "white_space", 1),
        ("code", "cut_short", 1),
        ("site", "other", 1),
    ]
    kinds += [
        ("flags", "to_null", 2),
        ("flags", "other", 1),
        ("reading", "from_null", 1),
    ]
    assert_same_rows(edits.count_change_kinds(pairs), kinds)
    patterns = [
        ("code,flags", 2, 0.5),
        ("code,reading", 1, 0.25),
        ("site,code,flags", 1, 0.25),
    ]
    assert_same_rows(edits.count_change_patterns(pairs), patterns)


def test_reconcile_amounts_breaks_down_difference_per_group(spark):
    source = [
        (1, "a_b_c_d", 10),
        (1, "e_f_g_h", 20),
        (1, "lost", 5),
        (None, "m_n_o_p", 7),
        (None, "q_r_s_t", 3),
    ]
    target = [
        *[(1, "a_b_c_d", 10)] * 3,
        (1, "e_f_g_h", 21),
        (2, "m_n_o_p", 7),
        (None, "q_r_s_t", 999),
        (2, "new", -4),
    ]
    dfs = [
        spark.createDataFrame(
            [(*row[:2], Decimal(row[2])) for row in rows],
            f"site int, visit string, fee {dtype}",
        )
        for rows, dtype in ((source, "decimal(4, 2)"), (target, "decimal(8, 4)"))
    ]
    expected = [
        (1, 35, 5, 0, 1, 20, 51, 0),
        (None, 10, 0, 0, -10, 0, 0, 1),
        (2, 0, 0, -4, 7, 0, 3, 0),
    ]
    assert_same_rows(reconcile_amounts(*dfs, "fee", [col("row.site")]), expected)


def test_distinguishes_introduced_from_inherited_broken_references(spark):
    visits = make_dataframes(
        spark,
        "site long",
        list(zip([1, 2, 2, 3, 4, 9, None])),
        list(zip([1, 2, 3, 3, 5, 9, None])),
    )
    sites = make_dataframes(
        spark, "site long", list(zip([1, 1, 2, None])), list(zip([1, 3]))
    )
    expected = [
        (2, "introduced", 2, 1),
        (3, "gone", 1, 2),
        (4, "gone", 1, 0),
        (5, "introduced", 0, 1),
    ]
    result = find_broken_references({"visits": visits}, {"site": sites})
    assert_same_rows(
        result,
        [("visits", "site", *row) for row in [*expected, (9, "inherited", 1, 1)]],
    )
