"""Column-level profiling and comparison of tables, without row matching.

Values that are only compared and never output are shuffled as 128-bit hashes (`high`, `low`).
"""

import math
from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    get,
    inline,
    isnull,
    length,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BooleanType, NumericType

from rowtally.functions.cells import (
    TIME_TYPES,
    Cell,
    cell_text,
    get_cells,
    hash_cells,
    quoted,
)
from rowtally.operators.lookup import MAX_HOT_KEYS
from rowtally.operators.sides import SIDES, counts_by_side, union_source_and_target
from rowtally.sources.frames import positions
from rowtally.sources.scratch import Staged, stage

# Approximate maximum number of value combinations per task in the candidate key search.
TASK_VALUES = 2_000_000
# Minimum number of distinct values per task for a column to be used as a partition column.
LEAD_VALUES = 10
# A partition is skewed if a column assigns it more than this multiple of the average row count.
CROWDED_LOAD = 1.25
# Approximate maximum bytes per map task, because each task buffers its shuffle output.
DEALT_BYTES = 256 * 2**20

# The column positions of a candidate key.
Key = tuple[int, ...]
# For each column, the names of the fixed-width fields that encode it.
Fields = Sequence[list[str]]
# Sentinel partition column, used for all keys when no column has high enough cardinality.
_NO_LEAD = -1


def profile_columns(source: DataFrame, target: DataFrame) -> DataFrame:
    """Compute the null count, exact distinct count and maximum text length per column and side."""
    rows = union_source_and_target(source, target)
    cells = get_cells(rows, "row")
    cell_structs = [
        struct(
            lit(position),
            hash_cells([cell], 1),
            hash_cells([cell], 2),
            length(cell_text(cell)),
        )
        for position, cell in enumerate(cells)
    ]
    values = rows.select(
        "side", inline(array(*cell_structs)).alias("position", "high", "low", "length")
    )
    value_counts = values.groupBy("position", "high", "low", "length").agg(
        *counts_by_side("count")
    )
    metric_templates = [
        "coalesce(sum(if(length IS NULL, {side}_count, 0)), 0) AS {side}_nulls",
        "count_if(length IS NOT NULL AND {side}_count > 0) AS {side}_distinct",
        "max(if({side}_count > 0, length, NULL)) AS {side}_longest",
    ]
    return (
        value_counts.unionByName(
            positions(rows.sparkSession, len(cells)), allowMissingColumns=True
        )
        .groupBy(get(lit(source.columns), "position").alias("column_name"))
        .agg(
            *[
                expr(template.format(side=side))
                for template in metric_templates
                for side in SIDES
            ]
        )
    )


def value_frequency_diff(
    source: DataFrame, target: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the values of `columns` whose counts differ between the tables. Array elements count individually."""
    rows = union_source_and_target(
        *(df.select(*map(quoted, columns)) for df in (source, target))
    )
    text_arrays = [
        (
            cell.value.cast("array<string>")
            if isinstance(cell.type, ArrayType)
            else array(cell_text(cell))
        )
        for cell in get_cells(rows, "row")
    ]
    return (
        rows.select("side", posexplode(array(*text_arrays)).alias("position", "texts"))
        .withColumn("column_name", get(lit(list(columns)), "position"))
        .select("side", "column_name", explode("texts").alias("cell_value"))
        .groupBy("column_name", "cell_value")
        .agg(*counts_by_side("count"))
        .withColumn("surplus", expr("target_count - source_count"))
        .where("surplus != 0")
    )


def map_columns_by_values(source: DataFrame, target: DataFrame) -> DataFrame:
    """Map each source column to the target column with the most similar set of text values, ignoring names.

    Each distinct value is reduced to a bitmask of the columns that contain it, and equal masks are aggregated,
    so column pairs are generated from a small table of counts rather than from the values.
    """
    num_source_columns = len(source.columns)
    values = _hash_non_null_values(source, 0).unionByName(
        _hash_non_null_values(target, num_source_columns)
    )
    words = range((num_source_columns + len(target.columns) + 63) // 64)
    masks = [
        f"bit_or(if(position DIV 64 = {word}, shiftleft(1L, position % 64), 0L))"
        for word in words
    ]
    mask_counts = (
        values.groupBy("high", "low")
        .agg(expr(f"array({', '.join(masks)}) AS masks"))
        .groupBy("masks")
        .count()
    )

    def explode_positions(offset: int, count: int) -> Column:
        """Explode the set positions among `count` bits from `offset`, preceded by a null meaning "any column"."""
        is_set = f"bit_get(masks[int((p + {offset}) DIV 64)], (p + {offset}) % 64) = 1"
        return expr(
            f"explode(array_prepend(filter(sequence(0, {count - 1}), p -> {is_set}), NULL))"
        )

    overlaps = (
        mask_counts.withColumn("position", explode_positions(0, num_source_columns))
        .withColumn(
            "target_position",
            explode_positions(num_source_columns, len(target.columns)),
        )
        .unionByName(
            positions(source.sparkSession, num_source_columns), allowMissingColumns=True
        )
        .groupBy(
            get(lit(source.columns), "position").alias("source_column"),
            get(lit(target.columns), "target_position").alias("target_column"),
        )
        .agg(F.sum("count").alias("shared"))
        .selectExpr(
            "*",
            "max(shared) OVER (PARTITION BY target_column) AS target_values",
            "max(shared) OVER (PARTITION BY source_column) AS source_values",
        )
        .where("source_column IS NOT NULL")
    )
    loss = "if(target_column IS NULL, 0D, -shared / (source_values + target_values - shared))"
    best_matches = overlaps.groupBy("source_column").agg(
        expr(f"min(struct({loss} AS loss, target_column)) AS best")
    )
    return best_matches.selectExpr(
        "source_column", "best.target_column", "abs(best.loss) AS jaccard"
    )


def score_candidate_keys(df: DataFrame, max_columns: int = 2) -> DataFrame:
    """Score how uniquely each combination of up to `max_columns` columns identifies the distinct rows.

    Each row yields one value per combination, so the task count scales with the number of values. Rows are
    partitioned by each high-cardinality column (`lead`), so combinations containing that column can be fully counted
    within a partition. Other combinations and hot values are pre-aggregated per partition and then shuffled.
    """
    names = df.columns
    keys = [
        key
        for size in range(1, max_columns + 1)
        for key in combinations(range(len(names)), size)
    ]
    encoded_cells = [
        _to_fixed_width_fields(cell, position)
        for position, cell in enumerate(get_cells(df))
    ]
    fields = [list(cell) for cell in encoded_cells]
    distinct = stage(
        df.select(
            *[
                value.alias(name)
                for cell in encoded_cells
                for name, value in cell.items()
            ]
        ).distinct(),
        variety=array(
            *[approx_count_distinct(xxhash64(*field_names)) for field_names in fields]
        ),
    )
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(distinct.rows * len(keys) / TASK_VALUES),
    )
    key_groups = _group_keys_by_partition_column(
        keys, distinct.metrics["variety"], distinct.rows, num_partitions
    )

    # Null out the hashes of fully counted values so that they collapse to one row per partition and candidate key.
    pending_hashes = [
        expr(f"if(settled, NULL, {half}) AS {half}") for half in ("high", "low")
    ]
    counts = (
        _hash_key_values(
            _repartition_by_key_columns(distinct, fields, key_groups, num_partitions),
            fields,
            keys,
            key_groups,
        )
        .groupBy("slice", "position", "settled", "high", "low")
        .count()
        .groupBy("slice", "position", *pending_hashes)
        .agg(F.count("*").alias("found"), expr("count_if(count = 1) AS once"))
        .repartition(num_partitions, "position", "high", "low")
        .groupBy("position", "high", "low")
        .agg(F.sum("found").alias("found"), F.sum("once").alias("once"))
        .unionByName(positions(df.sparkSession, len(keys)), allowMissingColumns=True)
        .groupBy("position")
        .agg(
            expr("coalesce(sum(if(high IS NULL, found, 1)), 0) AS combinations"),
            expr(
                "coalesce(sum(if(high IS NULL OR found = 1, once, 0)), 0) AS identified_rows"
            ),
        )
    )
    labels = lit([",".join(names[position] for position in key) for key in keys])
    return counts.select(
        get(labels, "position").alias("column_names"),
        "combinations",
        "identified_rows",
        expr("combinations = identified_rows AS is_key"),
    )


def quantiles_by_group(
    source: DataFrame,
    target: DataFrame,
    group: str,
    measure: str,
    percents: Sequence[int] = (5, 50, 95),
) -> DataFrame:
    """Compute the `count` and quantiles (`p05`, ...) of `measure` per `side` and `group`, ignoring nulls and NaNs.

    Quantiles are approximated from mergeable summaries, with a relative rank error of at most 1/2000.
    """
    columns = col(quoted(group)).alias("group"), col(quoted(measure)).alias("measure")
    values = union_source_and_target(
        source.select(*columns), target.select(*columns)
    ).select("side", "row.*")
    summaries = (
        values.where("measure IS NOT NULL AND NOT isnan(measure)")
        .groupBy("side", "group")
        .agg(
            F.count("*").alias("count"),
            percentile_approx(
                "measure", [percent / 100 for percent in percents], 2000
            ).alias("quantiles"),
        )
    )
    quantiles = [
        get("quantiles", position).alias(f"p{percent:02}")
        for position, percent in enumerate(percents)
    ]
    return summaries.select("side", "group", "count", *quantiles)


def _hash_non_null_values(df: DataFrame, position_offset: int) -> DataFrame:
    texts = df.select(
        posexplode(array(*[cell_text(cell) for cell in get_cells(df)]))
    ).where("col IS NOT NULL")
    hashes = ["xxhash64(1, col) AS high", "xxhash64(2, col) AS low"]
    return texts.selectExpr(f"pos + {position_offset} AS position", *hashes)


def _to_fixed_width_fields(cell: Cell, position: int) -> dict[str, Column]:
    """Encode a cell as its value if that is fixed-width, which compresses well, or otherwise as two hashes."""
    if isinstance(cell.type, (NumericType, BooleanType, *TIME_TYPES)):
        return {f"value{position}": cell.value}
    return {
        f"high{position}": hash_cells([cell], 1),
        f"low{position}": hash_cells([cell], 2),
    }


def _group_keys_by_partition_column(
    keys: Sequence[Key], variety: Sequence[int], rows: int, num_partitions: int
) -> dict[int, list[Key]]:
    """Group keys by their highest-cardinality column where a shuffle pays off. Affects performance, not results.

    A column qualifies if it can fill the partitions evenly and partial aggregation would not reduce one of its keys.
    The remaining keys are assigned to the lowest-cardinality partition column, whose rows include their columns anyway.
    """
    ranked = sorted(range(len(variety)), key=variety.__getitem__)
    top_column_by_key = {key: max(key, key=ranked.index) for key in keys}
    partition_cols = {
        column
        for key, column in top_column_by_key.items()
        if variety[column] >= LEAD_VALUES * num_partitions
        and math.prod(variety[position] for position in key) > rows / num_partitions
    }
    fallback_col = min(partition_cols, key=ranked.index, default=_NO_LEAD)
    key_groups = {}
    for key, column in top_column_by_key.items():
        key_groups.setdefault(
            column if column in partition_cols else fallback_col, []
        ).append(key)
    return key_groups


def _repartition_by_key_columns(
    distinct: Staged,
    fields: Fields,
    key_groups: Mapping[int, Sequence[Key]],
    num_partitions: int,
) -> DataFrame:
    """Shuffle each row to one partition (`slice`) per partition column (`lead`), with only the fields its keys need.

    Rows are hash-partitioned by that column, and `together` marks those co-located with all rows of the same value.
    Rows that would land in a skewed partition are distributed by a hash of the whole row instead.
    """
    rows = distinct.df
    fallback_partition = pmod(F.hash(*rows.columns), lit(num_partitions))

    def get_partition_id(column: int) -> Column:
        return (
            fallback_partition
            if column == _NO_LEAD
            else pmod(F.hash(lit(column), *fields[column]), lit(num_partitions))
        )

    def is_needed(position: int) -> Column:
        return col("lead").isin(
            [
                column
                for column, keys in key_groups.items()
                if any(position in key for key in keys)
            ]
        )

    assignments = inline(
        array(
            *[
                struct(
                    lit(column).alias("lead"), get_partition_id(column).alias("home")
                )
                for column in key_groups
            ]
        )
    )
    partition_counts = rows.select(assignments).groupBy("lead", "home").count()
    oversized = partition_counts.where(
        col("count") > CROWDED_LOAD * distinct.rows / num_partitions
    )
    skewed_partitions = stage(oversized.orderBy(desc("count")).limit(MAX_HOT_KEYS)).df

    if (
        num_map_tasks := math.ceil(distinct.bytes * len(key_groups) / DEALT_BYTES)
    ) > max(1, rows.rdd.getNumPartitions()):
        rows = rows.repartition(num_map_tasks, *rows.columns)
    pruned_fields = [
        when(is_needed(i), col(name)).alias(name)
        for i, names in enumerate(fields)
        for name in names
    ]
    return (
        rows.select("*", fallback_partition.alias("anywhere"), assignments)
        .join(broadcast(skewed_partitions), ["lead", "home"], "left")
        .withColumn("together", isnull("count"))
        .select(
            expr("if(together, home, anywhere) AS slice"),
            "lead",
            "together",
            *pruned_fields,
        )
        .repartitionById(num_partitions, "slice")
    )


def _hash_key_values(
    partitioned_df: DataFrame,
    fields: Fields,
    keys: Sequence[Key],
    key_groups: Mapping[int, Sequence[Key]],
) -> DataFrame:
    """Emit the `position` and value hash of each key in a row's key group; `settled` marks partition-local values."""
    cells = [get_cells(partitioned_df.select(names)) for names in fields]
    key_indexes = {key: i for i, key in enumerate(keys)}
    hashes = [
        array(
            *[
                hash_cells(column_cells, 2 * position + seed)
                for position, column_cells in enumerate(cells)
            ]
        ).alias(half)
        for seed, half in enumerate(("high", "low"))
    ]
    assigned_keys = coalesce(
        *[
            when(
                col("lead") == column,
                lit([key_indexes[key] for key in key_groups[column]]),
            )
            for column in key_groups
        ]
    )
    columns = get(lit([list(key) for key in keys]), "position")

    def xor_hashes(half: str) -> str:
        return " ^ ".join(
            f"coalesce(get({half}, get(columns, {n})), 0)"
            for n in range(max(map(len, keys)))
        )

    return (
        partitioned_df.select("slice", "lead", "together", *hashes)
        .withColumn("position", explode(assigned_keys))
        .withColumn("columns", columns)
        .selectExpr(
            "slice",
            "position",
            "together AND array_contains(columns, lead) AS settled",
            *[f"{xor_hashes(half)} AS {half}" for half in ("high", "low")],
        )
    )
