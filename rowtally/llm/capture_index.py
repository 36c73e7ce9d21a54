"""Build the capture history of every URL with an external merge sort.

Each task sorts its captures into a *run* and splits it at range boundaries shared by all tasks. All slices of a range
go to one task, which merges them with a loser tree (Knuth, volume 3, 5.4.1). Boundaries are full sort keys, so the
history of a hot URL spans many ranges and the size of each merge stays bounded as the input grows.
"""

import math
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lit,
    lower,
    lpad,
    monotonically_increasing_id,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    unix_micros,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from rowtally.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    segment_ids,
    run_offsets,
    to_numpy,
)
from rowtally.llm.corpus import settle
from rowtally.operators.ordering import number_rows
from rowtally.session import shuffle_partitions
from rowtally.sources.scratch import Staged

# Approximate maximum number of captures merged by one task.
RANGE_CAPTURES = 200_000
_SAMPLES_PER_RANGE = 64

Item = TypeVar("Item")


def url_key(url: Column) -> Column:
    """Build a web archive (SURT-style) sort key: `https://www.Example.com/a/?y&x#top` becomes `com,example)/a?x&y`.

    Case, scheme, user info, `www`, default ports, a trailing slash, query parameter order and the fragment are ignored.
    A null URL yields an empty key.
    """
    normalized = lower(regexp_replace(url, r"[\x00-\x20]", ""))
    pattern = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(?:www\d*\.)?([^/?#:]*)(?::(?:80|443)\b)?([^?#]*)\??([^#]*)"
    host, path, query = (
        regexp_extract(normalized, pattern, group) for group in (1, 2, 3)
    )
    port = regexp_extract(path, "^[^/]*", 0)
    path = regexp_replace(path, r"^[^/]*/?|/\z", "")
    sorted_query = concat(
        lit("?"), array_join(sort_array(split(nullif(query, lit("")), "&")), "&")
    )
    base_key = concat(
        array_join(reverse(split(host, r"\.")), ","), port, lit(")/"), path
    )
    return concat_ws("", base_key, sorted_query)


def build_capture_histories(captures_df: DataFrame) -> DataFrame:
    """Return (`ordinal`, `url_key`, `capture_no`, `row`) for every capture (`url`, `captured_at`, `record_id`, ...).

    `ordinal` counts from 0 by URL key and then timestamp (nulls first), and `capture_no` from 1 within a key.
    Ties are broken by `record_id`, and duplicate rows are numbered separately. Empty input yields an empty result.
    """
    # Flip the sign bit so that hex-encoded timestamps sort chronologically.
    hex_time = F.hex(
        unix_micros(col("captured_at").cast("timestamp")).bitwiseXOR(-(1 << 63))
    )
    tie_breakers = [
        lpad(coalesce(hex_time, lit("")), 16, "0"),
        "record_id",
        monotonically_increasing_id(),
    ]
    keyed_df = captures_df.select(
        url_key(col("url")).alias("url_key"),
        concat_ws(" ", *tie_breakers).alias("rest"),
        struct("*").alias("row"),
    )
    entries = settle(
        keyed_df.selectExpr(
            "binary(concat(url_key, ' ', rest)) AS key", "url_key", "row"
        )
    )
    bounds = captures_df.sparkSession.sparkContext.broadcast(
        _sample_range_boundaries(entries)
    )

    entry_schema = entries.df.schema
    slice_schema = (
        StructType().add("range", "long").add("entries", ArrayType(entry_schema))
    )
    merged_schema = StructType(
        [
            *StructType.fromDDL("range long, place long, capture_no long"),
            *entry_schema[1:],
        ]
    )
    runs = entries.df.sortWithinPartitions("key")
    slices = runs.mapInArrow(
        lambda batches: (_partition_run(batch, bounds.value) for batch in batches),
        slice_schema,
    )
    arrow_schema = to_arrow_schema(merged_schema)
    merged = slices.groupBy("range").applyInArrow(
        lambda table: _merge_range(table).cast(arrow_schema), merged_schema
    )
    merged = settle(merged).df
    return merged.join(broadcast(_range_offsets(merged)), "range").selectExpr(
        "captures_before + place AS ordinal",
        "url_key",
        "capture_no + if(capture_no = place + 1, history_before, 0) AS capture_no",
        "row",
    )


def merge_runs(runs: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """Merge sorted runs with a loser tree, using one comparison per level. Ties go to the earlier run."""
    iterators = [iter(run) for run in runs]

    def next_entry(run_index: int) -> tuple:
        """Return the run's next (exhausted, item, run index) tuple. Exhausted runs sort last."""
        for item in iterators[run_index]:
            return False, item, run_index
        return True, None, run_index

    # Node n has children 2n and 2n + 1, and the runs are the leaves. Each internal node stores its comparison's loser.
    num_runs = len(iterators)
    winners = [None] * num_runs + [
        next_entry(run_index) for run_index in range(num_runs)
    ]
    losers = [None] * num_runs
    for node in range(num_runs - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    exhausted, item, run_index = winners[1] if num_runs else (True, None, None)
    while not exhausted:
        yield item
        winner = next_entry(run_index)
        node = run_index + num_runs
        while node := node // 2:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
        exhausted, item, run_index = winner


def _sample_range_boundaries(entries: Staged) -> list[bytes]:
    """Sample one boundary key per range. Boundaries affect load balancing, never the result."""
    num_ranges = max(
        shuffle_partitions(entries.df.sparkSession),
        math.ceil(entries.rows / RANGE_CAPTURES),
    )
    rows_per_range = max(entries.rows // num_ranges, 1)
    stride = max(rows_per_range // _SAMPLES_PER_RANGE, 1)
    sample_df = number_rows(
        entries.df.where(pmod(xxhash64("key"), lit(stride)) == 0).select("key"), ["key"]
    )
    return sorted(
        sample_df.where(col("ordinal") % (rows_per_range // stride) == 0)
        .toArrow()["key"]
        .to_pylist()
    )


def _partition_run(run: pa.RecordBatch, bounds: list[bytes]) -> pa.RecordBatch:
    range_ids = np.array(
        [bisect_right(bounds, key) for key in to_numpy(run["key"])], np.int64
    )
    offsets = run_offsets(range_ids)
    return pa.record_batch(
        {
            "range": range_ids[offsets[:-1]],
            "entries": to_list_array(run.to_struct_array(), offsets),
        }
    )


def _merge_range(slices: pa.Table) -> pa.Table:
    entries = pa.Table.from_struct_array(pc.list_flatten(slices["entries"]))
    keys = to_numpy(entries["key"])
    offsets = sizes_to_offsets(to_numpy(pc.list_value_length(slices["entries"])))
    runs = [
        zip(keys[start:stop], range(start, stop), strict=True)
        for start, stop in pairwise(offsets.tolist())
    ]
    entries = entries.take([position for _, position in merge_runs(runs)])
    positions = np.arange(len(entries))
    url_offsets = run_offsets(to_numpy(entries["url_key"]))
    return pa.table(
        {
            "range": pa.repeat(slices["range"][0], len(entries)),
            "place": positions,
            "capture_no": positions - url_offsets[segment_ids(url_offsets)] + 1,
            "url_key": entries["url_key"],
            "row": entries["row"],
        }
    )


def _range_offsets(merged: DataFrame) -> DataFrame:
    """For each range, count the captures in preceding ranges, both in total and for its first URL key."""
    range_stats_df = merged.groupBy("range").agg(
        count("*"), F.min("url_key"), F.max(struct("url_key", "capture_no"))
    )
    offsets = []
    total_captures = 0
    prev_key = None
    prev_key_count = 0
    for range_id, size, first_key, (last_key, last_key_count) in sorted(
        range_stats_df.collect()
    ):
        carryover = prev_key_count if first_key == prev_key else 0
        offsets.append(
            {
                "range": range_id,
                "captures_before": total_captures,
                "history_before": carryover,
            }
        )
        total_captures += size
        prev_key = last_key
        prev_key_count = last_key_count + (carryover if last_key == first_key else 0)
    schema = pa.schema(
        {name: pa.int64() for name in ("range", "captures_before", "history_before")}
    )
    return merged.sparkSession.createDataFrame(pa.Table.from_pylist(offsets, schema))
