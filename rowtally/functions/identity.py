"""Hash functions for matching rows without a primary key.

A `RowHasher` maps the cells of a row to a 16-byte digest; rows match when their digests are equal.
`text_digest` is the default. The others are stricter or more lenient, and they can be composed:
`ignore_columns(["loaded_at"], normalize_strings())`.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    lpad,
    md5,
    nullif,
    octet_length,
    reflect,
    regexp_replace,
    translate,
    trim,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StringType

from rowtally.functions.cells import Cell, cell_text, hash_cells

# Delimiters for `row_text` and `identifier`, respectively. Identifiers are also tokenized on the latter.
TEXT_SEPARATOR = ","
TOKEN_SEPARATOR = "_"

RowHasher = Callable[[Sequence[Cell]], Column]


def row_text(cells: Sequence[Cell]) -> Column:
    """Concatenate the non-null values with commas. Commas inside values are not escaped."""
    return _concat_cells(cells, TEXT_SEPARATOR)


def fingerprint(cells: Sequence[Cell]) -> Column:
    """Return the MD5 of the row text as lowercase hex."""
    return md5(row_text(cells))


def identifier(cells: Sequence[Cell]) -> Column:
    """Concatenate the non-null values with underscores to form the input for row tokenization."""
    return _concat_cells(cells, TOKEN_SEPARATOR)


def md5_digest(text: Column | str) -> Column:
    """Return the MD5 of a string as 16 bytes, half the shuffle size of its hex form."""
    return _unhex_non_null(md5(text))


def content_digest(*values: Column | str) -> Column:
    """Hash values to a 16-byte digest. The values must not contain nulls."""
    return _longs_to_digest(xxhash64(lit(1), *values), xxhash64(lit(2), *values))


def as_fingerprint(digest: Column | str) -> Column:
    """Encode a digest as lowercase hex."""
    return translate(F.hex(digest), "ABCDEF", "abcdef")


def text_digest(cells: Sequence[Cell]) -> Column:
    """Hash the row text. This does not detect a value shifted into an adjacent null cell."""
    return md5_digest(row_text(cells))


def strict_digest(cells: Sequence[Cell]) -> Column:
    """Hash a row cell by cell: null equals only null, NaN equals NaN, and an empty array differs from null."""
    return _longs_to_digest(hash_cells(cells, 1), hash_cells(cells, 2))


def ignore_columns(
    columns: Iterable[str], hasher: RowHasher = text_digest
) -> RowHasher:
    """Wrap `hasher` to exclude columns that are expected to differ."""
    ignored = set(columns)

    def hash_row(cells: Sequence[Cell]) -> Column:
        if unknown := ignored - {cell.name for cell in cells}:
            raise ValueError(
                f"Cannot ignore columns that the table lacks: {sorted(unknown)}"
            )
        return hasher([cell for cell in cells if cell.name not in ignored])

    return hash_row


def normalize_strings(hasher: RowHasher = text_digest) -> RowHasher:
    """Wrap `hasher` to normalize case, whitespace and Unicode form in string columns."""

    def hash_row(cells: Sequence[Cell]) -> Column:
        return hasher(
            [
                (
                    cell._replace(value=normalize_text(cell.value))
                    if isinstance(cell.type, StringType)
                    else cell
                )
                for cell in cells
            ]
        )

    return hash_row


def normalize_text(text: Column) -> Column:
    """Normalize to lowercase NFC, then collapse and trim whitespace. Return null if the result is empty."""
    collapsed = regexp_replace(lower(normalize_nfc(text)), r"[ \t\r\n]+", " ")
    return nullif(trim(collapsed), lit(""))


def normalize_nfc(text: Column) -> Column:
    """Normalize to Unicode NFC in the JVM, using the ICU library bundled with Spark."""
    normalized = reflect(
        lit("com.ibm.icu.text.Normalizer"), lit("compose"), text, lit(False)
    )
    return when(octet_length(text) > length(text), normalized).otherwise(text)


def _longs_to_digest(high: Column, low: Column) -> Column:
    return _unhex_non_null(
        concat(lpad(F.hex(high), 16, "0"), lpad(F.hex(low), 16, "0"))
    )


def _unhex_non_null(hex_digits: Column) -> Column:
    """Decode hex as a non-nullable column, so Spark does not recompute the digest for a null check before each join."""
    return coalesce(unhex(hex_digits), lit(b""))


def _concat_cells(cells: Sequence[Cell], separator: str) -> Column:
    """Concatenate non-null values, flattening arrays into their non-null elements."""
    string_cols = [
        (
            cell.value.cast("array<string>")
            if isinstance(cell.type, ArrayType)
            else cell_text(cell)
        )
        for cell in cells
    ]
    return concat_ws(separator, *string_cols)
