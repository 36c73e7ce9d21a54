"""Row comparison with tolerances for numeric, date and timestamp columns.

Matching within a tolerance is not transitive, so it cannot be done by comparing digests. Instead, each
tolerance column is bucketed into grid cells about as wide as the tolerance, and each row probes its own
cell and the adjacent ones. This remains an equi-join, however many rows are equal in all other columns.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    equal_null,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    signum,
    try_subtract,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from rowtally.functions.cells import (
    FLOAT_TYPES,
    TIME_TYPES,
    Cell,
    get_cells,
    to_epoch_micros,
)
from rowtally.functions.identity import strict_digest
from rowtally.operators.lookup import bloom_prefilter, lookup_join, sparse_lookup_join
from rowtally.operators.sides import SIDES, counts_by_side, union_source_and_target
from rowtally.sources.scratch import stage

# Grid cells are wider than the tolerance, so matches are at most one cell apart. They are narrower than twice
# the tolerance, so any value between two values in the same cell is within tolerance of at least one of them.
_CELL_WIDTH = 1.5


@dataclass(frozen=True)
class AbsoluteTolerance:
    """Matches values that differ by at most `amount` (in microseconds for dates and timestamps)."""

    amount: float

    def __post_init__(self):
        if self.amount <= 0:
            raise ValueError("An absolute tolerance must be positive")

    def close(self, left: Column, right: Column) -> Column:
        return try_subtract(greatest(left, right), least(left, right)) <= self.amount

    def grid_cell(self, value: Column, is_integral: bool) -> Column:
        if is_integral:
            return call_function("div", value, lit(math.ceil(self.amount)))
        return _grid_index(value.cast("double") / self.amount)


@dataclass(frozen=True)
class RelativeTolerance:
    """Matches values that differ by at most `share` times the larger absolute value."""

    share: float

    def __post_init__(self):
        if not 0 < self.share < 1:
            raise ValueError("A relative tolerance must lie between 0 and 1")

    def close(self, left: Column, right: Column) -> Column:
        left = left.cast("double")
        right = right.cast("double")
        return F.abs(left - right) <= self.share * greatest(F.abs(left), F.abs(right))

    def grid_cell(self, value: Column, is_integral: bool) -> Column:
        """Return the log-scale grid cell, offset past the smallest double so that opposite signs do not collide."""
        value = value.cast("double")
        return _grid_index(
            signum(value) * (log(F.abs(value)) + 750) / -math.log1p(-self.share)
        )


Tolerance = AbsoluteTolerance | RelativeTolerance


def find_unmatched_with_tolerance(
    source: DataFrame, target: DataFrame, tolerances: Mapping[str, Tolerance]
) -> DataFrame:
    """Return (`side`, `row`) for every row with no match in the other table, including duplicates.

    Rows match if the columns in `tolerances` are within tolerance and all other columns are equal. Null, NaN
    and infinities match only themselves. List the column with the most distinct values per grid cell
    first, because only its minimum and maximum in each cell are compared.
    """
    rows = union_source_and_target(source, target)
    cells = {cell.name: cell for cell in get_cells(rows, "row")}
    if not tolerances or tolerances.keys() - cells.keys():
        raise ValueError(f"Tolerances must name some of the columns {list(cells)}")
    axes = {
        f"v{index}": tolerance for index, tolerance in enumerate(tolerances.values())
    }
    rows = rows.withColumn("digest", strict_digest(list(cells.values())))
    points = stage(
        rows.groupBy(
            "digest",
            strict_digest(
                [cell for name, cell in cells.items() if name not in tolerances]
            ).alias("fixed"),
            *[
                _to_numeric(cells[name]).alias(axis)
                for name, axis in zip(tolerances, axes, strict=True)
            ],
        ).agg(*counts_by_side("copies"))
    ).df
    exact_mismatches = stage(points.where("source_copies = 0 OR target_copies = 0"))
    matched_digests = _find_matched_digests(
        exact_mismatches.df, bloom_prefilter(points, exact_mismatches, "fixed"), axes
    )
    unmatched_digests = stage(
        exact_mismatches.df.join(matched_digests, "digest", "left_anti").select(
            "digest"
        )
    )
    key_counts = points.selectExpr("digest", "source_copies + target_copies AS count")
    return sparse_lookup_join(rows, unmatched_digests, "digest", key_counts).select(
        "side", "row"
    )


def _find_matched_digests(
    probes: DataFrame, points: DataFrame, axes: Mapping[str, Tolerance]
) -> DataFrame:
    """Return the digests of probes that are within tolerance of a point on the other side."""
    first_axis, *other_axes = axes
    grid = {
        f"{axis}_cell": _grid_cell(points, axis, tolerance)
        for axis, tolerance in axes.items()
    }
    probes = probes.withColumns(grid)
    for name in grid:
        probes = probes.withColumn(
            name,
            expr(f"explode(array(try_add({name}, -1), {name}, try_add({name}, 1)))"),
        )

    min_max_aggs = [
        expr(f"{agg}({first_axis}) FILTER (WHERE {side}_copies > 0) AS {side}_{agg}")
        for side in SIDES
        for agg in ("min", "max")
    ]
    cell_bounds = stage(
        points.withColumns(grid)
        .groupBy(
            xxhash64("fixed", *grid).alias("cell"),
            *[col(name).alias(f"their_{name}") for name in ["fixed", *other_axes]],
        )
        .agg(
            *min_max_aggs,
            *[expr(f"max({side}_copies) > 0 AS in_{side}") for side in SIDES],
        )
    )

    def is_within_tolerance(axis: str, candidate: Column) -> Column:
        probe = col(axis)
        return equal_null(probe, candidate) | (
            _is_finite(probe)
            & _is_finite(candidate)
            & axes[axis].close(probe, candidate)
        )

    cell_min, cell_max = (
        expr(f"if(source_copies = 0, source_{agg}, target_{agg})")
        for agg in ("min", "max")
    )
    is_match = expr(
        "fixed = their_fixed AND if(source_copies = 0, in_source, in_target)"
    )
    is_match &= is_within_tolerance(first_axis, cell_min) | is_within_tolerance(
        first_axis, cell_max
    )
    for axis in other_axes:
        is_match &= is_within_tolerance(axis, col(f"their_{axis}"))
    candidates = lookup_join(
        probes.withColumn("cell", xxhash64("fixed", *grid)).drop(*grid),
        cell_bounds,
        "cell",
    )
    return candidates.where(is_match).select("digest").distinct()


def _to_numeric(cell: Cell) -> Column:
    if isinstance(cell.type, TIME_TYPES):
        return to_epoch_micros(cell)
    return (
        cell.value.cast("double") if isinstance(cell.type, FLOAT_TYPES) else cell.value
    )


def _is_finite(value: Column) -> Column:
    return F.abs(value.cast("double")) < math.inf


def _grid_cell(points: DataFrame, axis: str, tolerance: Tolerance) -> Column:
    """Return a point's grid cell along one axis, falling back to a hash for values that cannot be bucketed."""
    value = col(axis)
    cell_index = tolerance.grid_cell(
        value, isinstance(points.schema[axis].dataType, IntegralType)
    )
    return coalesce(cell_index, xxhash64(value, value.isNull()))


def _grid_index(scaled_value: Column) -> Column:
    return floor(when(F.abs(scaled_value) < 2.0**62, scaled_value / _CELL_WIDTH))
