"""Reconcile two tables without a primary key to find edited, missing, added and duplicate rows."""

from rowtally.errors import (
    ColumnNamesDiffer,
    ReconciliationError,
    RowCountMismatch,
    UnsupportedTable,
)
from rowtally.operators.classify import classify_unmatched
from rowtally.operators.exact import compare_exact
from rowtally.operators.pairing import cell_diff
from rowtally.operators.schema import align_types
from rowtally.plans.batch import reconcile_batch

__all__ = [
    "ColumnNamesDiffer",
    "ReconciliationError",
    "RowCountMismatch",
    "UnsupportedTable",
    "align_types",
    "cell_diff",
    "classify_unmatched",
    "compare_exact",
]
