"""Repair a copy of the target so that it matches the source."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from rowtally.errors import ReconciliationError
from rowtally.operators.repair import apply_repairs, plan_repairs, has_same_rows
from rowtally.operators.schema import align_types
from rowtally.sources.scratch import scratch_scope
from rowtally.sources.tables import save_table


class RepairResult(NamedTuple):
    """The saved repair operations (`repair`, `copies`, `row`) and the saved repaired table."""

    repairs: DataFrame
    repaired: DataFrame


def repair_target(source: DataFrame, target: DataFrame, path: str) -> RepairResult:
    """Apply a minimal set of repairs to a copy of the target cast to the source schema.

    The copy is saved to `table` under `path`, and the repairs to `repairs`. The original target is not modified
    and may change while the job runs. The repaired copy is read back and validated against the source, so
    rerunning the job on it produces no repairs.
    """
    table_path = f"{path}/table"
    target_copy = save_table(align_types(target, source.schema), table_path)
    with scratch_scope(source.sparkSession):
        repairs = save_table(plan_repairs(source, target_copy), f"{path}/repairs")
        if repairs.isEmpty():
            return RepairResult(repairs, target_copy)
        repaired = save_table(apply_repairs(target_copy, repairs), table_path)
    if not has_same_rows(source, repaired):
        raise ReconciliationError(
            f"The repaired table under {table_path} differs from the source; has that changed?"
        )
    return RepairResult(repairs, repaired)
