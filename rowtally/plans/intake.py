"""Ingest CSV files, quarantining malformed records without losing valid ones."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_except, coalesce, col, lit, transform
from pyspark.sql.types import StringType, StructField, StructType

from rowtally.functions.csv import unescape
from rowtally.operators.lookup import lookup_join
from rowtally.session import map_concurrently
from rowtally.sources.csv_export import CsvExport
from rowtally.sources.csv_records import header_text, read_records
from rowtally.sources.scratch import stage
from rowtally.sources.tables import save_table

logger = logging.getLogger(__name__)


class IngestionResult(NamedTuple):
    """Outputs of a CSV ingestion run.

    ledger: (`file_name`, `first_line`, `status`, `record_text`, `field_count`) for every record and malformed line.
    accepted: the saved valid records, as string columns named after the header.
    quarantine: the saved ledger entries for everything that was rejected.
    refused_files: the saved (`file_name`, `missing_columns`, `unexpected_columns`) for files with an invalid header.
    """

    ledger: DataFrame
    accepted: DataFrame
    quarantine: DataFrame
    refused_files: DataFrame


def ingest_csv(
    spark: SparkSession,
    input_dir: str,
    columns: Sequence[str],
    path: str,
    file_name: Column | None = None,
) -> IngestionResult:
    """Read a directory of CSV files, validate their headers against `columns`, and save the results under `path`.

    A file with a different header is rejected without stopping the others, and only its header line is recorded,
    as 'wrong_header'. Records in the remaining files are marked 'accepted', 'too_many_fields' or 'broken_quoting'.
    Blank lines and valid headers are skipped. For `file_name`, see `read_records`.
    """
    records = read_records(spark, input_dir, file_name)
    expected_columns = lit(list(columns))
    invalid_headers = stage(
        records.where(col("is_header") & (col("csv_text") != header_text(columns)))
    )
    if invalid_headers.rows:
        logger.warning(
            "%d file(s) have a wrong header; their columns are under %s/refused_files",
            invalid_headers.rows,
            path,
        )
    actual_columns = coalesce(transform("fields", unescape), array())
    rejected_files = invalid_headers.df.select(
        "file_name",
        array_except(expected_columns, actual_columns).alias("missing_columns"),
        array_except(actual_columns, expected_columns).alias("unexpected_columns"),
    )

    data = records.where("NOT is_header AND csv_text != ''")
    data = lookup_join(
        data,
        invalid_headers.narrowed(invalid_headers.df.select("file_name")),
        "file_name",
        "left_anti",
    )
    status = f"""CASE WHEN fields IS NULL THEN 'broken_quoting'
                      WHEN array_size(fields) > {len(columns)} THEN 'too_many_fields'
                      ELSE 'accepted' END AS status"""
    location_columns = ["file_name", "first_line"]
    ledger = data.selectExpr(
        *location_columns,
        status,
        "csv_text AS record_text",
        "array_size(fields) AS field_count",
    ).union(
        invalid_headers.df.selectExpr(
            *location_columns,
            "'wrong_header'",
            r"substring_index(csv_text, '\n', 1)",
            "NULL",
        )
    )

    tables = {
        "accepted": CsvExport(data, columns).rows(
            StructType([StructField(n, StringType()) for n in columns])
        ),
        "quarantine": ledger.where("status != 'accepted'"),
        "refused_files": rejected_files,
    }
    return IngestionResult(
        ledger,
        *map_concurrently(
            spark, lambda name: save_table(tables[name], f"{path}/{name}"), tables
        ),
    )
