import hashlib
import math
import random
import re
import unicodedata
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from rowtally.functions.identity import ignore_columns, normalize_strings
from rowtally.operators import conversion, exact
from rowtally.operators.accepted import split_by_acceptance
from rowtally.operators.schema import align_types
from rowtally.operators.tolerance import (
    AbsoluteTolerance,
    find_unmatched_with_tolerance,
)
from tests import model
from tests.support import assert_same_rows, bag, comparable, collect_rows

SOURCE, TARGET = model.make_edge_case_tables(seed=2)
SIDES = {"source": (SOURCE, TARGET), "target": (TARGET, SOURCE)}


@pytest.fixture(scope="module")
def frames(spark):
    return [
        spark.createDataFrame(rows, model.EDGE_CASE_SCHEMA) for rows in (SOURCE, TARGET)
    ]


def unmatched_on_both_sides(source, target, key=model.text):
    sides = {"source": (source, target), "target": (target, source)}
    return [
        (side, row)
        for side, tables in sides.items()
        for row in model.unmatched(*tables, key)
    ]


def test_fingerprint_is_md5_of_row_text(frames):
    row_texts = [(side, model.text(row)) for side in SIDES for row in SIDES[side][0]]
    counts = Counter(
        (side, hashlib.md5(text.encode()).hexdigest()) for side, text in row_texts
    )
    assert_same_rows(
        exact.fingerprint_counts(*frames),
        [(*key, count) for key, count in counts.items()],
    )


def test_strict_comparison_detects_shifted_values(frames):
    unmatched_by_text = {
        (side, comparable(row)) for side, row in unmatched_on_both_sides(SOURCE, TARGET)
    }
    unmatched_by_value = unmatched_on_both_sides(SOURCE, TARGET, comparable)
    expected = [
        (side, row, (side, comparable(row)) not in unmatched_by_text)
        for side, row in unmatched_by_value
    ]
    assert any(strict_only for _, _, strict_only in expected)
    assert_same_rows(exact.compare_strict(*frames), expected)


def test_strict_comparison_distinguishes_nested_nulls(spark):
    values = [
        None,
        [],
        [None],
        [[]],
        [[None]],
        [["a"], None],
        [None, ["a"]],
        [["a", None]],
    ]
    values += [[["a"], ["b"]], [["a", "b"]], [["ab"]]]
    df = spark.createDataFrame(
        [(value,) for value in values], "nested array<array<string>>"
    )
    assert exact.duplicate_rows(df, exact.strict_digest).isEmpty()


def test_negative_zero_differs_by_text_but_not_by_value(spark):
    source_df, target_df = (
        spark.createDataFrame(rows, "x double")
        for rows in ([(0.0,)], [(-0.0,), (-0.0,)])
    )
    unmatched = collect_rows(exact.distinct_unmatched(source_df, target_df))
    assert sorted((side, str(row["x"]), n) for side, row, n in unmatched) == [
        ("source", "0.0", 1),
        ("target", "-0.0", 2),
    ]
    assert exact.compare_strict(source_df, target_df).isEmpty()


def test_ignore_columns_excludes_columns_and_rejects_unknown_names(frames):
    expected = unmatched_on_both_sides(
        SOURCE, TARGET, lambda row: model.text(row[1:-1])
    )
    assert_same_rows(
        exact.unmatched_rows(*frames, ignore_columns(["id", "seen"])), expected
    )
    with pytest.raises(ValueError, match="typo"):
        exact.unmatched_rows(*frames, ignore_columns(["typo"]))


def test_normalize_strings_handles_case_whitespace_and_unicode_form(spark):
    def normalize_row(row):
        return row[0], re.sub(
            "[ \t\r\n]+", " ", unicodedata.normalize("NFC", row[1] or "").lower()
        ).strip(" ")

    pairs = [
        ("Zoë", "ZOE\N{COMBINING DIAERESIS}"),
        (" a \t\r\nb ", "a b"),
        (" ", None),
        ("ΟΔΟΣ", "οδος"),
    ]
    pairs += [("Zoë", "Zoe"), ("a b", "ab"), ("a\N{NO-BREAK SPACE}", "a")]
    source, target = (list(enumerate(texts)) for texts in zip(*pairs, strict=True))
    frames = [
        spark.createDataFrame(rows, "n long, s string") for rows in (source, target)
    ]
    unmatched_df = exact.unmatched_rows(*frames, normalize_strings())
    assert (
        assert_same_rows(
            unmatched_df, unmatched_on_both_sides(source, target, normalize_row)
        )
        == 6
    )


def test_absolute_tolerance_is_exact_for_large_integers(spark):
    max_long = 2**63 - 1
    source_df = spark.createDataFrame([(max_long,), (2**60,), (-max_long,)], "n long")
    target_df = spark.createDataFrame([(max_long - 1,), (2**60 + 2,)], "n long")
    expected = [
        ("source", (2**60,)),
        ("source", (-max_long,)),
        ("target", (2**60 + 2,)),
    ]
    assert_same_rows(
        find_unmatched_with_tolerance(
            source_df, target_df, {"n": AbsoluteTolerance(1)}
        ),
        expected,
    )


def test_split_by_acceptance_matches_on_side_and_identifier(spark, frames):
    unmatched = unmatched_on_both_sides(SOURCE, TARGET)
    accepted_keys = [("target", model.identifier(row)) for _, row in unmatched[::2]] * 2
    result = split_by_acceptance(
        *frames, spark.createDataFrame(accepted_keys, "side string, identifier string")
    )
    expected_accepted = [
        (side, row)
        for side, row in unmatched
        if (side, model.identifier(row)) in accepted_keys
    ]
    assert_same_rows(result.accepted, expected_accepted)
    assert bag(result.open) == bag(unmatched) - bag(expected_accepted)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_aligns_types_and_reports_lossy_casts(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    schema = StructType.fromDDL("day date, days int, fee decimal(4,2), flag boolean")
    raw_rows = [
        ("1980-01-31", 3.0, Decimal("10.0000"), 1),
        (" 1980-01-31 ", 3.75, Decimal("10.0040"), -1),
        ("1980", -3.75, Decimal("-0.0050"), 0),
        ("1980-02-30", math.nan, Decimal("99.9950"), None),
        ("", 3e9, None, None),
    ]
    target_df = spark.createDataFrame(
        raw_rows, "day string, days double, fee decimal(8,4), flag int"
    )
    valid_row = (date(1980, 1, 31), 3, Decimal("10.00"), True)
    null_row = (None,) * 4

    assert_same_rows(
        align_types(target_df, schema),
        [valid_row, valid_row, (None, -3, Decimal("-0.01"), False), null_row, null_row],
    )
    expected_losses = [
        ("day", 5, 3, 1),
        ("days", 5, 2, 2),
        ("fee", 4, 1, 2),
        ("flag", 3, 0, 1),
    ]
    assert_same_rows(conversion.conversion_losses(target_df, schema), expected_losses)
    assert conversion.lossy_rows(target_df, schema).count() == 12
    assert_same_rows(
        conversion.duplicates_from_conversion(target_df, schema),
        [(valid_row, 2, 2), (null_row, 2, 2)],
    )
    for audit in (
        conversion.conversion_losses,
        conversion.lossy_rows,
        conversion.duplicates_from_conversion,
    ):
        assert audit(target_df, target_df.schema).isEmpty()


def test_date_cast_accepts_only_valid_iso_dates_and_timestamps(spark):
    valid = ["1980-01-31 23:59", "1980-01-31T10:00:59.25", "1980-01-31T10:00:00+01:00 "]
    malformed = [
        "1980-01-31 25:61",
        "1980-01-31T99:99 junk",
        "1980-01-31 10:00 or 1981",
        "1980-01-31 10:00:60",
    ]
    target_df = spark.createDataFrame(
        [(text, text) for text in valid + malformed], "text string, day string"
    )
    aligned_df = align_types(target_df, StructType.fromDDL("text string, day date"))
    assert_same_rows(
        aligned_df,
        [
            (text, date(1980, 1, 31) if text in valid else None)
            for text in valid + malformed
        ],
    )
