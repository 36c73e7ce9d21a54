"""Loaders for the migration tables. A *source* table is from the legacy system; its *target* is the imperfect copy.

- `records_*`: hospital visits. `labs_*`: lab results. `facilities_*`: a small table of facilities.
- `records_reload`: a second copy of the visits, loaded one facility at a time.
- `patients_*_csv`: the patient register as raw CSV records (`file_name`, `line_no`, `csv_text`).
- `target_fixes`: the log of corrections to `records_target`.
- `pair_reviews`: clerical review labels (`same_result`) for pairs of lab results.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from rowtally.operators.sides import SIDES

TABLE_PAIRS = ("records", "labs", "facilities")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_pair(
    spark: SparkSession, data_dir: str, name: str
) -> tuple[DataFrame, DataFrame]:
    """Load the source and target for one of `TABLE_PAIRS`, without casting the target's columns."""
    source, target = (load(spark, data_dir, f"{name}_{side}") for side in SIDES)
    return source, target


def records(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return load_pair(spark, data_dir, "records")


def labs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return load_pair(spark, data_dir, "labs")


def load_labelled_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the clerical reviews as labelled pairs: (`review_id`, `source`, `target`, `label`)."""
    reviews = load(spark, data_dir, "pair_reviews")
    column_names = [
        name.removeprefix("source_")
        for name in reviews.columns
        if name.startswith("source_")
    ]
    structs = [
        struct(*[col(f"{side}_{name}").alias(name) for name in column_names]).alias(
            side
        )
        for side in SIDES
    ]
    return reviews.select("review_id", *structs, col("same_result").alias("label"))
