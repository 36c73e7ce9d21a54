"""Convert between rows with duplicates and distinct rows with occurrence counts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, when

from rowtally.functions.cells import FLOAT_TYPES, cell_text, get_cells, quoted
from rowtally.session import shuffle_partitions

# Maximum number of copies of a row generated per chunk.
CHUNK_COPIES = 50_000


def collapse_copies(df: DataFrame) -> DataFrame:
    """Deduplicate a DataFrame with a `row` struct, counting occurrences in `copies` with map-side aggregation.

    Grouping normalizes -0.0 to 0.0, which would change a row's string form, so zeros are also grouped as strings.
    """
    float_cells = [
        cell for cell in get_cells(df, "row") if isinstance(cell.type, FLOAT_TYPES)
    ]
    row, zero_keys = col("row"), []
    for i, cell in enumerate(float_cells):
        zero_keys.append(when(cell.value == 0, cell_text(cell)).alias(f"zero_{i}"))
        row = row.withField(
            quoted(cell.name), coalesce(col(f"zero_{i}").cast(cell.type), cell.value)
        )
    counts_df = df.groupBy(*df.columns, *zero_keys).agg(count("*").alias("copies"))
    return counts_df.withColumn("row", row).select(*df.columns, "copies")


def expand_copies(df: DataFrame, max_copies: int | None = None) -> DataFrame:
    """Repeat each row `copies` times, adding a 1-based `copy` index.

    Heavily duplicated rows are split into chunks and exploded across tasks, which scans `df` twice.
    Pass `max_copies`, an upper bound on `copies`, to skip the second scan when no row needs chunking.
    """
    if max_copies is not None and max_copies <= CHUNK_COPIES:
        return df.where("copies > 0").withColumn(
            "copy", expr("explode(sequence(1L, copies))")
        )
    unchunked_df = expand_copies(df.where(col("copies") <= CHUNK_COPIES), CHUNK_COPIES)
    chunked_df = (
        df.where(col("copies") > CHUNK_COPIES)
        .withColumn("chunk", expr(f"explode(sequence(1L, copies, {CHUNK_COPIES}L))"))
        .repartition(shuffle_partitions(df.sparkSession))
        .withColumn(
            "copy",
            expr(
                f"explode(sequence(chunk, least(chunk + {CHUNK_COPIES - 1}, copies)))"
            ),
        )
    )
    return unchunked_df.unionByName(chunked_df.drop("chunk"))
