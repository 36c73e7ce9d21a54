"""Find the groups and periods affected by each change rule, using a space-time scan statistic (Kulldorff, 1997).

A faulty load corrupts the rows of one group (such as a facility), one period, or one group within one period.
Changed cells (hits) and rows are counted into daily time series: one per rule across all groups, and one per rule
and group. Each series yields a candidate scope, the interval with the strongest evidence of an elevated hit rate.
For each rule, group candidates that outscore the all-groups candidate are accepted; if none does, the all-groups
candidate is accepted. The covered counts are subtracted and the search repeats until no significant scope remains.

Only counts are shuffled. A series has one entry per calendar day, so its size does not depend on the group's size.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    inline,
    lit,
    to_json,
    xxhash64,
)

from rowtally.functions.cells import quoted
from rowtally.functions.identity import strict_digest
from rowtally.learning.change_rules import explain_changed_cells
from rowtally.operators.exact import with_digest
from rowtally.operators.lookup import lookup_join
from rowtally.operators.sides import SOURCE, pack, union_all
from rowtally.sources.scratch import Staged, stage

# Minimum gain in log-likelihood ratio for a period to be preferred over the group's full history.
_MIN_PERIOD_EVIDENCE = 10.0
# Starting rates for the interval search, as interpolation weights between the rule's base rate and 1.
_INITIAL_RATES = (0.02, 0.2, 0.9)

# Sentinel `place` for the all-groups series. Other series store the group in a JSON array, so null is a valid group.
_ALL_GROUPS = "*"
_SERIES_KEYS = ["rule_id", "place"]
_CANDIDATE_SCHEMA = "rule_id long, place string, first_day date, last_day date, hits long, rows long, evidence double"


def find_fault_scopes(
    pairs: DataFrame,
    source_df: DataFrame,
    group: str,
    time: str,
    min_cells: int = 10,
    min_evidence: float = 25.0,
) -> DataFrame:
    """Find the scopes of the change rules in (`source`, `target`) pairs, each from a distinct row of `source_df`.

    Returns (`column_name`, `rule`, `scope`, `group`, `first_day`, `last_day`, `cell_count`, `rows_in_scope`, `hit_rate`).
    `scope` is 'group', 'period' or 'group and period', based on the source columns named by `group` and `time`; the
    group is returned as a string. A rule can have multiple scopes, and cells outside them are reported as 'scattered'.
    Each changed cell is counted once, in the first scope found to contain it, as is each distinct source row per rule.

    A scope requires at least `min_cells` cells and a log-likelihood ratio of at least `min_evidence` against a uniform
    rate. Null is treated as its own group. Rows with a null time belong to no period. Empty input produces no rows.
    """
    if min_evidence <= 0:
        raise ValueError("The least evidence must be positive")
    cells_df = explain_changed_cells(
        pairs, min_cells, *_group_and_day_columns(SOURCE, group, time)
    )
    counts_df = cells_df.groupBy("column_name", "rule", "place", "day").agg(
        F.count("*").alias("hits")
    )
    hits_df = stage(counts_df.withColumn("rule_id", xxhash64("column_name", "rule"))).df
    rows_df = (
        with_digest(pack(source_df), strict_digest)
        .select("digest", *_group_and_day_columns("row", group, time))
        .distinct()
    )
    series = _build_daily_series(
        hits_df,
        stage(rows_df.groupBy("place", "day").agg(F.count("*").alias("rows"))).df,
        min_cells,
    )

    scopes = []
    while (accepted := _select_scopes(series, min_cells, min_evidence)).rows:
        scopes.append(accepted.df)
        series = _subtract_scopes(series, accepted)
    null_date_bounds = dict.fromkeys(("first_day", "last_day"), lit(None).cast("date"))
    scopes.append(_rule_totals(series).where("hits > 0").withColumns(null_date_bounds))

    rules = stage(hits_df.select("rule_id", "column_name", "rule").distinct())
    return lookup_join(union_all(scopes), rules, "rule_id").selectExpr(
        "column_name",
        "rule",
        f"""CASE WHEN place = '{_ALL_GROUPS}' THEN if(first_day IS NULL, 'scattered', 'period')
                 ELSE if(first_day IS NULL, 'group', 'group and period') END AS scope""",
        "get(from_json(place, 'array<string>'), 0) AS group",
        "first_day",
        "last_day",
        "hits AS cell_count",
        "rows AS rows_in_scope",
        "try_divide(hits, rows) AS hit_rate",
    )


class ScoredInterval(NamedTuple):
    """A half-open index range [`start`, `stop`) of a series, with the log-likelihood ratio of an elevated hit rate."""

    evidence: float
    start: int
    stop: int


def evidence(hits: int, rows: int, total_hits: int, total_rows: int) -> float:
    """Return the log-likelihood ratio of an elevated hit rate in a subset of rows versus a uniform rate."""
    if hits * total_rows <= total_hits * rows:
        return 0.0
    return (
        _log_likelihood(hits, rows)
        + _log_likelihood(total_hits - hits, total_rows - rows)
        - _log_likelihood(total_hits, total_rows)
    )


def find_best_interval(
    hits: np.ndarray, rows: np.ndarray, total_hits: int, total_rows: int
) -> ScoredInterval:
    """Find an interval that locally maximizes the log-likelihood ratio. Each iteration takes linear time.

    With the inside and outside rates fixed, the most likely interval is a maximum subarray. The rates are then
    re-estimated from that interval, and the process repeats until the score stops improving.
    """
    cum_hits, cum_rows = (
        np.concatenate([[0], np.cumsum(counts)]) for counts in (hits, rows)
    )
    base_rate = total_hits / (total_rows + 1)
    intervals = []
    for weight in _INITIAL_RATES:
        rate_in = base_rate + weight * (1 - base_rate)
        rate_out = base_rate
        interval = ScoredInterval(0.0, 0, 0)
        while True:
            hit_score, miss_score = np.log(
                [rate_in / rate_out, (1 - rate_in) / (1 - rate_out)]
            )
            cum_score = cum_hits * hit_score + (cum_rows - cum_hits) * miss_score
            stop = int(np.argmax(cum_score - np.minimum.accumulate(cum_score)))
            start = int(np.argmin(cum_score[: stop + 1]))
            hits_in, rows_in = (
                int(cum_counts[stop] - cum_counts[start])
                for cum_counts in (cum_hits, cum_rows)
            )
            if (
                score := evidence(hits_in, rows_in, total_hits, total_rows)
            ) <= interval.evidence:
                break
            interval = ScoredInterval(score, start, stop)
            rate_in = (hits_in + 0.5) / (rows_in + 1)
            rate_out = (total_hits - hits_in + 0.5) / (total_rows - rows_in + 1)
        intervals.append(interval)
    return max(intervals)


def _log_likelihood(hits: int, rows: int) -> float:
    return float(
        sum(count * np.log(count / rows) for count in (hits, rows - hits) if count > 0)
    )


def _group_and_day_columns(struct_col: str, group: str, time: str) -> list[Column]:
    group_key = to_json(array(col(f"{struct_col}.{quoted(group)}").cast("string")))
    return [
        group_key.alias("place"),
        col(f"{struct_col}.{quoted(time)}").try_cast("date").alias("day"),
    ]


def _build_daily_series(
    hits_df: DataFrame, row_counts_df: DataFrame, min_cells: int
) -> DataFrame:
    """Return (`rule_id`, `place`, `day`, `hits`, `rows`), excluding per-group series with fewer than `min_cells` hits."""
    rollup_key = explode(array("place", lit(_ALL_GROUPS)))
    hits_df = hits_df.withColumn("place", rollup_key).selectExpr(
        *_SERIES_KEYS, "day", "hits", "0L AS rows"
    )
    daily_rows_df = (
        row_counts_df.withColumn("place", rollup_key)
        .groupBy("place", "day")
        .agg(F.sum("rows").alias("rows"))
    )
    calendars = stage(
        daily_rows_df.groupBy("place").agg(
            expr("collect_list(struct(day, 0L AS hits, rows)) AS calendar")
        )
    )
    eligible_df = _sum_counts(hits_df, *_SERIES_KEYS).where(
        f"hits >= {min_cells} OR place = '{_ALL_GROUPS}'"
    )
    date_spine_df = lookup_join(eligible_df, calendars, "place").select(
        *_SERIES_KEYS, inline("calendar")
    )
    return _aggregate_daily(hits_df.unionByName(date_spine_df))


def _select_scopes(series: DataFrame, min_cells: int, min_evidence: float) -> Staged:
    """Select non-overlapping scopes for each rule: either per-group scopes or a single all-groups scope."""
    totals_df = _rule_totals(series).where(col("hits") >= max(min_cells, 1))
    active_rules = stage(
        totals_df.selectExpr("rule_id", "hits AS all_hits", "rows AS all_rows")
    )
    candidates_df = (
        lookup_join(series, active_rules, "rule_id")
        .groupBy(_SERIES_KEYS)
        .applyInArrow(_propose_scope, _CANDIDATE_SCHEMA)
    )
    significant = stage(
        candidates_df.where(
            (col("evidence") >= min_evidence) & (col("hits") >= min_cells)
        )
    )
    if not significant.rows:
        return significant
    all_groups_evidence = expr(
        f"max(if(place = '{_ALL_GROUPS}', evidence, 0)) AS general"
    )
    thresholds = stage(
        significant.df.groupBy("rule_id").agg(
            all_groups_evidence, F.max("evidence").alias("best")
        )
    )
    selected_df = lookup_join(significant.df, thresholds, "rule_id").where(
        f"if(place = '{_ALL_GROUPS}', evidence = best, evidence > general)"
    )
    return stage(selected_df.drop("evidence", "general", "best"))


def _propose_scope(series: pa.Table) -> pa.Table:
    series = series.sort_by("day")
    hits = series["hits"].to_numpy()
    rows = series["rows"].to_numpy()
    totals = series["all_hits"][0].as_py(), series["all_rows"][0].as_py()
    num_days = len(series) - series["day"].null_count
    interval = find_best_interval(hits[:num_days], rows[:num_days], *totals)
    endpoints = [interval.start, interval.stop - 1]
    if (
        full_score := evidence(int(hits.sum()), int(rows.sum()), *totals)
    ) + _MIN_PERIOD_EVIDENCE > interval.evidence:
        interval = ScoredInterval(full_score, 0, len(series))
        endpoints = [None, None]
    bounds = series["day"].take(pa.array(endpoints, pa.int64()))
    span = slice(interval.start, interval.stop)
    candidate = {name: series[name][:1] for name in _SERIES_KEYS} | {
        "first_day": bounds[:1],
        "last_day": bounds[1:],
    }
    return pa.table(
        candidate
        | {
            "hits": [hits[span].sum()],
            "rows": [rows[span].sum()],
            "evidence": [interval.evidence],
        }
    )


def _subtract_scopes(series: DataFrame, scopes: Staged) -> DataFrame:
    """Remove entries covered by `scopes`. Counts removed from a group are also subtracted from the all-groups series."""
    bounds_df = scopes.df.select(
        *_SERIES_KEYS, "first_day", "last_day", lit(True).alias("scoped")
    )
    periods = scopes.narrowed(
        bounds_df.where(col("place") == _ALL_GROUPS).drop("place")
    )
    is_covered = expr(
        "(scoped AND (first_day IS NULL OR day BETWEEN first_day AND last_day)) IS TRUE"
    )
    joined_df = (
        lookup_join(series, periods, "rule_id", "left")
        .where(~is_covered)
        .select(series.columns)
    )
    joined_df = joined_df.join(bounds_df, _SERIES_KEYS, "left")
    negated_counts = {
        "place": lit(_ALL_GROUPS),
        "hits": -col("hits"),
        "rows": -col("rows"),
    }
    return _aggregate_daily(
        joined_df.where(~is_covered).unionByName(
            joined_df.where(is_covered).withColumns(negated_counts)
        )
    )


def _aggregate_daily(df: DataFrame) -> DataFrame:
    """Sum counts per series and day, keeping only days with a positive row count."""
    return stage(_sum_counts(df, *_SERIES_KEYS, "day").where("rows > 0")).df


def _rule_totals(series: DataFrame) -> DataFrame:
    return _sum_counts(series.where(col("place") == _ALL_GROUPS), *_SERIES_KEYS)


def _sum_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("hits").alias("hits"), F.sum("rows").alias("rows")
    )
