import json
from datetime import date, datetime
from decimal import Decimal

import pandas as pd
import pytest

import rowtally
from rowtally.functions.identity import strict_digest
from rowtally.sources.frames import as_dataframe, to_pandas
from tests.support import assert_same_rows

# Synthetic patient records for testing.
VISIT_SCHEMA = (
    "id long, name string, age long, city string, diagnosis string, fee double"
)
SOURCE_VISITS = [
    (1, "Ann", 34, "Oslo", "flu", 120.5),
    (2, "Bob", 51, "Lima", "gout", 80.0),
    *[(3, "Cy", 29, "Pune", "acne", 45.0)] * 2,
    (4, "Di", 62, "Kyiv", "cold", 30.0),
    (5, "Ed", 47, "Rome", "rash", 55.0),
    (6, "Flo", 38, "Bern", "burn", 70.0),
]
TARGET_VISITS = [
    *[(1, "Ann", 34, "Oslo", "flu", 120.5)] * 2,
    (2, "Bob", 51, "Lima", "gout", 85.0),
    (3, "Cy", 29, "Pune", "acne", 45.0),
    (4, "Di", 63, "Riga", "cold", 30.0),
    (5, "Ed", 48, "Nice", "mumps", 55.0),
    (7, "Gus", 21, "Doha", "sprain", 95.0),
]
LETTERS_SCHEMA = "n long, a string, b string, c string"


def test_to_pandas_enforces_configurable_row_limit(spark):
    assert len(to_pandas(spark.range(5), most_rows=5)) == 5
    with pytest.raises(ValueError, match="at most 4 rows"):
        to_pandas(spark.range(5), most_rows=4)


def test_pandas_conversion_preserves_types_and_maps_missing_values_to_null(
    spark, configure
):
    configure("spark.sql.session.timeZone", "Europe/Berlin")
    dst_gap_timestamp = datetime(2024, 3, 31, 2, 30)
    pandas_df = pd.DataFrame(
        {
            "whole": pd.array([1, None], "Int32"),
            "real": [0.5, float("nan")],
            "text": ["nan", float("nan")],
            "kind": pd.Categorical(["x", None]),
            "day": [date(2024, 1, 2), None],
            "time": pd.to_datetime([dst_gap_timestamp, None]),
            "money": [Decimal("1.50"), None],
            "nothing": [None, None],
        },
        index=[7, 9],
    )
    spark_df = as_dataframe(pandas_df, spark)
    expected_types = [
        "int",
        "double",
        "string",
        "string",
        "date",
        "timestamp_ntz",
        "decimal(3,2)",
        "string",
    ]
    assert [dtype for _, dtype in spark_df.dtypes] == expected_types
    expected = [
        (
            1,
            0.5,
            "nan",
            "x",
            date(2024, 1, 2),
            dst_gap_timestamp,
            Decimal("1.50"),
            None,
        ),
        (None,) * 8,
    ]
    assert_same_rows(spark_df, expected)
    assert_same_rows(as_dataframe(to_pandas(spark_df), spark), expected)


def make_pair_with_nulls_and_duplicates(spark):
    """Return source and target DataFrames with duplicate and all-null rows, plus the expected reconciliation result."""
    matched_row = (1, "a", "b", "c")
    null_row = (None,) * 4
    source = [
        matched_row,
        matched_row,
        matched_row,
        null_row,
        null_row,
        (2, "d", "e", "f"),
        (3, "g", None, None),
        (4, "h", "i", "j"),
    ]
    target = [matched_row, null_row, null_row, (2, "d", "e", "x"), (4, "h", "i", "j")]
    return [spark.createDataFrame(rows, LETTERS_SCHEMA) for rows in (source, target)], (
        "reported",
        1,
        1,
        1,
        0,
        6,
        5,
        2,
    )


def test_reconcile_batch_computes_summary_without_extra_source_scan(spark, tmp_path):
    (source, target), expected = make_pair_with_nulls_and_duplicates(spark)
    rows_read = spark.sparkContext.accumulator(0)
    tracked_df = spark.createDataFrame(
        source.rdd.map(lambda row: rows_read.add(1) or row), source.schema
    )
    assert_same_rows(
        rowtally.reconcile_batch(spark, {"pair": (tracked_df, target)}, str(tmp_path)),
        [("pair", *expected)],
    )
    assert rows_read.value <= 2 * source.count()
