"""CLI that reconciles two tables and saves the report. Run it with `python -m rowtally` or `spark-submit`."""

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from rowtally import (
    Options,
    ReconciliationError,
    Report,
    reconcile,
    reconcile_csv_files,
)
from rowtally.functions.identity import (
    ignore_columns,
    normalize_strings,
    strict_digest,
    text_digest,
)
from rowtally.functions.similarity import DEFAULT_THRESHOLD, cell_facts, row_tokens
from rowtally.plans.csv_files import quarantine_path
from rowtally.sources.report import FORMATS


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI. Return 0 if a report was saved, or 1 on a `ReconciliationError`."""
    args = _parser().parse_args(argv)
    spark = (
        SparkSession.getActiveSession()
        or SparkSession.builder.appName("rowtally").getOrCreate()
    )
    try:
        report = _run(spark, args)
    except ReconciliationError as error:
        print(error, file=sys.stderr)
        return 1
    for section in report.manifest().collect():
        print(f"{section.title}: {section.note or section.row_count}")
    for side, count in report.malformed_records.items():
        if count:
            print(
                f"Malformed records in the {side}, not compared: {count} (see {quarantine_path(args.report)})"
            )
    print(f"Saved in {report.folder}")
    return 0


def _run(spark: SparkSession, args: argparse.Namespace) -> Report:
    hasher = strict_digest if args.strict else text_digest
    options = Options(
        threshold=args.threshold,
        pairing=args.pairing,
        keep_copies=args.keep_copies,
        identity=ignore_columns(
            args.ignore, normalize_strings(hasher) if args.normalize_text else hasher
        ),
        tokenizer=cell_facts if args.by_cell else row_tokens,
    )
    inputs = args.source, args.target
    if args.format == "csv":
        return reconcile_csv_files(
            spark, *inputs, args.report, options, args.report_format or "csv"
        )
    read = (
        spark.table if args.format == "table" else spark.read.format(args.format).load
    )
    return reconcile(
        *map(read, inputs), args.report, options, args.report_format or "parquet"
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "rowtally", description="Reconciles two tables that have no key."
    )
    parser.add_argument("source", help="the table that is taken to be right")
    parser.add_argument("target", help="its copy")
    parser.add_argument("report", help="the folder to save the report in")
    parser.add_argument(
        "--format",
        default="csv",
        help="csv (default), 'table' for catalog names, or a Spark format",
    )
    parser.add_argument(
        "--report-format",
        choices=FORMATS,
        help="default: csv for CSV inputs, else parquet",
    )
    parser.add_argument(
        "--threshold",
        type=float,
        default=DEFAULT_THRESHOLD,
        help="similarity that marks an edit",
    )
    parser.add_argument(
        "--pairing", choices=("position", "similarity"), default="position"
    )
    parser.add_argument(
        "--keep-copies",
        action="store_true",
        help="pair and show every copy of a changed row",
    )
    parser.add_argument(
        "--strict",
        action="store_true",
        help="match cell by cell rather than by row text",
    )
    parser.add_argument(
        "--normalize-text",
        action="store_true",
        help="disregard case, white space and Unicode form",
    )
    parser.add_argument(
        "--by-cell",
        action="store_true",
        help="judge similarity by whole cells rather than tokens",
    )
    parser.add_argument(
        "--ignore",
        action="append",
        default=[],
        metavar="COLUMN",
        help="do not match on this column",
    )
    return parser


if __name__ == "__main__":
    logging.basicConfig(format="%(message)s")
    logging.getLogger("rowtally").setLevel(logging.INFO)
    sys.exit(main())
