"""Queries for schema differences and for data loss from casting the target to the source types."""

from pyspark.sql import DataFrame, SparkSession

from rowtally.operators import conversion, schema
from rowtally.operators.sides import SIDES
from rowtally.queries.sql import RECORDS
from rowtally.queries.tables import TABLE_PAIRS, load_pair, records
from rowtally.sources.frames import create_local_relation
from rowtally.sources.scratch import new_output_path
from rowtally.sources.tables import save_table

_COLUMNS_SQL = " UNION ALL ".join(
    f"""SELECT '{pair_name}' AS table_pair, '{side}' AS side, column_name, row_number() OVER () AS place,
               CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                    WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type) END AS kind
        FROM (DESCRIBE {pair_name}_{side})"""
    for pair_name in TABLE_PAIRS
    for side in SIDES
)


def column_name_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns present in only one table of a pair. Any such column blocks a comparison."""
    rows = []
    for pair_name in TABLE_PAIRS:
        source, target = load_pair(spark, data_dir, pair_name)
        for side, names in zip(
            SIDES, schema.diff_column_names(source.schema, target.schema), strict=True
        ):
            rows += [(pair_name, name, side) for name in names]
    return create_local_relation(
        spark, rows, "table_pair string, column_name string, side string"
    )


COLUMN_NAME_DIFF_SQL = f"""
SELECT table_pair, column_name, min(side) AS side FROM ({_COLUMNS_SQL}) GROUP BY ALL HAVING count(*) = 1
"""


def column_type_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns whose source and target types differ, which a comparison will cast."""
    rows = []
    for pair_name in TABLE_PAIRS:
        source, target = load_pair(spark, data_dir, pair_name)
        rows += [
            (pair_name, *change)
            for change in schema.find_type_changes(source.schema, target.schema)
        ]
    schema_ddl = "table_pair string, column_name string, source_type string, target_type string, same_position boolean"
    return create_local_relation(spark, rows, schema_ddl)


COLUMN_TYPE_DIFF_SQL = f"""
WITH described AS ({_COLUMNS_SQL})
SELECT table_pair, column_name, s.kind AS source_type, t.kind AS target_type, s.place = t.place AS same_position
FROM described s JOIN described t USING (table_pair, column_name)
WHERE s.side = 'source' AND t.side = 'target' AND s.kind <> t.kind
"""


def align_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the target visits to the source types. Values that cannot be cast become null."""
    source, target = records(spark, data_dir)
    return schema.align_types(target, source.schema)


ALIGN_TYPES_SQL = f"SELECT * FROM {RECORDS.converted('records_target')}"


def conversion_loss_audit(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Count the target values that are nulled or altered by casting, and save the affected rows."""
    source, target = records(spark, data_dir)
    lossy_rows = conversion.lossy_rows(target, source.schema).select(
        "column_name", "loss", "row.*"
    )
    save_table(lossy_rows, output_path or new_output_path(spark, "lossy-rows"))
    return conversion.conversion_losses(target, source.schema)


CONVERSION_LOSS_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count({name}) AS present_values,
               count({name}) - count({cast_expr}) AS failed_values,
               count(*) FILTER (cast_to_type({cast_expr}, {name}) <> {name}) AS altered_values
        FROM records_target""" for name, cast_expr in RECORDS.conversions.items()
)


def duplicates_from_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct target visits that become duplicates after casting to the source types."""
    source, target = records(spark, data_dir)
    return conversion.duplicates_from_conversion(target, source.schema).select(
        "row.*", "raw_variants", "copies"
    )


DUPLICATES_FROM_CONVERSION_SQL = f"""
SELECT {RECORDS.names}, count(*) AS raw_variants, sum(n)::BIGINT AS copies
FROM {RECORDS.converted("(SELECT *, count(*) AS n FROM records_target GROUP BY ALL)", "n,")}
GROUP BY ALL HAVING count(*) > 1
"""
