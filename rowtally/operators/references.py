"""Referential integrity checks for a migration: foreign keys that are missing from the referenced table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, inline, lit, struct

from rowtally.functions.cells import quoted
from rowtally.operators.sides import SIDES, counts_by_side, labelled_union, union_all

TablePair = tuple[DataFrame, DataFrame]


def find_broken_references(
    referring: Mapping[str, TablePair], referred: Mapping[str, TablePair]
) -> DataFrame:
    """Return one row per `table_pair`, `column_name` and `missing_id` that is broken on at least one side.

    `referring` maps names to the table pairs to check. `referred` maps each foreign key column to the pair of
    parent tables, which must use the same column name. The `verdict` is 'introduced' if an id is broken only in
    the target, 'gone' if only in the source, and 'inherited' otherwise. `source_rows` and `target_rows` count the
    referencing rows. Null foreign keys are ignored. References are pre-aggregated before the shuffle, so a hot
    key is reduced to one row.
    """

    def unpivot_ids(df: DataFrame, side: str, columns: list[str]) -> DataFrame:
        id_structs = [
            struct(lit(name).alias("column_name"), col(quoted(name)).alias("id"))
            for name in columns
        ]
        return df.select(lit(side).alias("side"), inline(array(*id_structs))).where(
            "id IS NOT NULL"
        )

    def unpivot_pair(pair: TablePair, columns: list[str]) -> DataFrame:
        return union_all(
            unpivot_ids(df, side, columns) for side, df in zip(SIDES, pair, strict=True)
        )

    foreign_keys = labelled_union(
        "table_pair",
        {name: unpivot_pair(pair, list(referred)) for name, pair in referring.items()},
    )
    parent_keys = union_all(
        unpivot_pair(pair, [column]) for column, pair in referred.items()
    )
    join_keys = ["column_name", "id"]
    return (
        foreign_keys.groupBy(*join_keys, "table_pair")
        .agg(*counts_by_side("rows"))
        .join(
            parent_keys.groupBy(join_keys).agg(*counts_by_side("entries")),
            join_keys,
            "left",
        )
        .withColumns(
            {
                f"in_{side}": expr(f"{side}_rows > 0 AND nvl({side}_entries, 0) = 0")
                for side in SIDES
            }
        )
        .where("in_source OR in_target")
        .selectExpr(
            "table_pair",
            "column_name",
            "id AS missing_id",
            "CASE WHEN NOT in_source THEN 'introduced' WHEN in_target THEN 'inherited' ELSE 'gone' END AS verdict",
            "source_rows",
            "target_rows",
        )
    )
