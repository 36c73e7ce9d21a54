"""Tests that compare the built-in queries with their reference SQL and check their physical plans."""

import importlib
import inspect
import pkgutil
import re

import pytest
from pyspark.sql import DataFrame

import rowtally.queries
from rowtally.queries import edits, estimates, exact, profiles, similarity
from rowtally.queries.sql import LABS, RECORDS
from tests.support import (
    assert_same_as_sql,
    assert_same_rows,
    bag,
    connect_duckdb,
    physical_plan,
    collect_rows,
)

MODULES = [
    importlib.import_module(f"rowtally.queries.{module.name}")
    for module in pkgutil.iter_modules(rowtally.queries.__path__)
]
QUERIES = {
    name: (query, getattr(module, f"{name.upper()}_SQL", None))
    for module in MODULES
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ != "rowtally.queries.tables"
    and not name.startswith("_")
    if "data_dir" in query.__annotations__
    and query.__annotations__["return"] is DataFrame
}


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def database(folder):
    return connect_duckdb(folder)


def test_every_sql_constant_has_a_matching_query():
    sql_names = {
        name
        for module in MODULES
        for name in vars(module)
        if name.endswith("_SQL") and name[0] != "_"
    }
    assert {name.removesuffix("_SQL").lower() for name in sql_names} < set(QUERIES)


@pytest.mark.parametrize(("query", "statement"), QUERIES.values(), ids=QUERIES)
def test_query_matches_sql_and_has_scalable_plan(
    spark, folder, database, written_plans, query, statement
):
    result = query(spark, folder)
    assert statement is None or assert_same_as_sql(result, database, statement) > 0
    for plan in [*written_plans, physical_plan(result)]:
        assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan), plan


def test_matched_sample_returns_1000_matched_rows(spark, folder, database):
    sql = f"{LABS.steps()} SELECT {LABS.names} FROM stacked ANTI JOIN unmatched USING (txt) WHERE side = 'source'"
    sample = bag(exact.matched_sample(spark, folder))
    assert sample.total() == 1000 and sample <= bag(database.sql(sql).fetchall())


def test_daily_checksums_match_iff_daily_rows_match(spark, folder, database):
    expected_sql = f"""{RECORDS.steps()}
        SELECT day, sum(n), sum(m), bool_and(n = m)
        FROM (SELECT admitted_at::DATE AS day, count(*) FILTER (side = 'source') AS n, count(*) - n AS m
              FROM stacked GROUP BY day, txt)
        GROUP BY day"""
    result = profiles.daily_checksums(spark, folder).drop(
        "source_checksum", "target_checksum"
    )
    assert_same_rows(result, database.sql(expected_sql).fetchall())


def test_approximate_queries_meet_recall_targets_without_false_positives(
    spark, folder, database
):
    exact_pairs = bag(database.sql(similarity.SIMILAR_PAIRS_SQL).fetchall())
    approx_pairs = bag(estimates.approx_similar_pairs(spark, folder))
    assert (
        approx_pairs <= exact_pairs
        and approx_pairs.total() >= 0.9 * exact_pairs.total()
    )
    assert all(score < 0.8 for *_, score in exact_pairs - approx_pairs)

    exact_unmatched = bag(
        row[1:]
        for row in database.sql(exact.UNMATCHED_ROWS_SQL).fetchall()
        if row[0] == "source"
    )
    approx_unmatched = bag(estimates.approx_unmatched_screen(spark, folder))
    assert approx_unmatched <= exact_unmatched and len(approx_unmatched) >= 0.98 * len(
        exact_unmatched
    )


def test_learned_rules_explain_most_changed_cells(spark, folder, database):
    rule_counts = collect_rows(
        edits.learned_change_rules(spark, folder).select("rule", "cell_count")
    )
    changed_cell_count = len(database.sql(edits.CHANGED_CELLS_SQL).fetchall())
    assert sum(count for _, count in rule_counts) == changed_cell_count
    assert (
        sum(count for rule, count in rule_counts if rule != "unexplained")
        >= 0.9 * changed_cell_count
    )
