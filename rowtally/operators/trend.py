"""Track how source-target discrepancies change between two versions of the target."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rowtally.functions.identity import as_fingerprint
from rowtally.operators.exact import with_digest
from rowtally.operators.schema import align_types
from rowtally.operators.sides import labelled_union, pack


def discrepancy_trend(
    source: DataFrame, target_before: DataFrame, target_after: DataFrame
) -> DataFrame:
    """Return (`side`, `fingerprint`, `trend`) for each fingerprint that is unmatched in either version.

    The trend is 'resolved', 'new' or 'persisting'. Both comparisons are computed in a single aggregation.
    """
    tables = {"source": source, "before": target_before, "after": target_after}
    rows = labelled_union(
        "version",
        {
            name: pack(align_types(table, source.schema))
            for name, table in tables.items()
        },
    )
    flags = [expr(f"bool_or(version = '{name}') AS in_{name}") for name in tables]
    presence = with_digest(rows).groupBy("digest").agg(*flags)
    return presence.where("in_source != in_before OR in_source != in_after").select(
        expr("if(in_source, 'source', 'target') AS side"),
        as_fingerprint("digest").alias("fingerprint"),
        expr(
            "CASE in_source WHEN in_after THEN 'resolved' WHEN in_before THEN 'new' ELSE 'persisting' END AS trend"
        ),
    )
