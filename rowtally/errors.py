"""Exceptions raised when two tables cannot be reconciled."""

from collections.abc import Sequence


class ReconciliationError(ValueError):
    """Base class for errors caused by the input data rather than the cluster."""


class ColumnNamesDiffer(ReconciliationError):
    """The two tables do not have the same set of column names."""

    def __init__(self, only_in_source: Sequence[str], only_in_target: Sequence[str]):
        self.only_in_source = list(only_in_source)
        self.only_in_target = list(only_in_target)
        super().__init__(
            f"Column names differ: only in source {self.only_in_source}, only in target {self.only_in_target}"
        )


class RowCountMismatch(ReconciliationError):
    """Source and target have different numbers of changed rows, so they cannot be paired by position."""

    def __init__(self, source_rows: int, target_rows: int):
        self.source_rows = source_rows
        self.target_rows = target_rows
        super().__init__(
            f"Row count mismatch: {source_rows} (actual) vs {target_rows} (mismatched)"
        )


class UnsupportedTable(ReconciliationError):
    """A table cannot be compared because of duplicate column names, a non-orderable type or inconsistent headers."""
