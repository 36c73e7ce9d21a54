"""Row tokenization and Jaccard similarity."""

from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_size,
    array_union,
    split,
    try_divide,
    when,
)

from rowtally.functions.cells import Cell, hash_cells
from rowtally.functions.identity import TOKEN_SEPARATOR, identifier

# Minimum Jaccard similarity for an unmatched row to be classified as an edit of another row.
DEFAULT_THRESHOLD = 0.5

Tokenizer = Callable[[Sequence[Cell]], Column]


def split_tokens(text: Column | str) -> Column:
    """Split an identifier into distinct tokens. Empty tokens are kept, so there is always at least one."""
    return array_distinct(split(text, TOKEN_SEPARATOR))


def row_tokens(cells: Sequence[Cell]) -> Column:
    """Return the default token set of a row, ignoring which column each token came from."""
    return split_tokens(identifier(cells))


def cell_facts(cells: Sequence[Cell]) -> Column:
    """Return a column-aware token set with one token per non-null cell. Values are never split."""
    tokens = [
        when(cell.value.isNotNull(), hash_cells([cell], position))
        for position, cell in enumerate(cells)
    ]
    return array_compact(array(*tokens))


def shared_tokens(left: Column | str, right: Column | str) -> Column:
    """Return the size of the intersection of two token sets."""
    return array_size(array_intersect(left, right))


def all_tokens(left: Column | str, right: Column | str) -> Column:
    """Return the size of the union of two token sets."""
    return array_size(array_union(left, right))


def jaccard(left: Column | str, right: Column | str) -> Column:
    """Return the Jaccard similarity (intersection over union), or null if both sets are empty."""
    return try_divide(shared_tokens(left, right), all_tokens(left, right))


def threshold_to_fraction(threshold: float | Fraction) -> Fraction:
    """Convert a threshold to a fraction to avoid floating-point error, so that 0.4 means exactly 2/5."""
    fraction = Fraction(threshold).limit_denominator(1_000_000)
    if not 0 < fraction <= 1:
        raise ValueError(
            f"A similarity threshold must be above 0 and at most 1, not {threshold}"
        )
    return fraction


def meets_threshold(overlap: Column, total_size: Column, threshold: Fraction) -> Column:
    """Check whether two sets meet a Jaccard threshold, using integer arithmetic.

    `overlap` is the size of their intersection and `total_size` is the sum of their sizes.
    """
    weight = threshold.numerator + threshold.denominator
    return (
        overlap.cast("long") * weight >= total_size.cast("long") * threshold.numerator
    )
