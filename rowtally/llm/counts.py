"""Compute exact corpus-wide counts of hashed keys, such as words or shingles, and join them back to the texts.

One row per key and document would be many times the size of the corpus. Instead, each *chunk* of adjacent documents
pre-aggregates its keys and sends them to hash buckets as packed arrays (the *requests*). Each bucket sums the counts
and returns the totals for each chunk's keys (the *responses*), which are then grouped with the chunk's compressed
texts. A key is sent once per chunk regardless of its frequency, so there are no hot keys, and both chunks and buckets
have a bounded size.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rowtally.llm.arrays import (
    HASH_MULTIPLIER,
    sizes_to_offsets,
    find_hashes,
    segment_ids,
    pack_segments,
    reduce_segments,
    run_offsets,
    to_numpy,
    unpack_segments,
)
from rowtally.llm.corpus import setting, settle
from rowtally.llm.text import slice_batches
from rowtally.session import shuffle_partitions
from rowtally.sources.scratch import Staged

# Bytes of text per chunk. There are as many buckets as chunks, so each gets about one chunk's worth of keys.
CHUNK_BYTES = 8 << 20
# Key flags in `map_with_shared_keys`: the key occurs in multiple records, and at least one record is indexed under it.
SEVERAL, INDEXED = 1, 2
# In the first pass, a *tag* (any one of these bits) replaces `INDEXED` and identifies how the record is indexed.
TAG_BITS = 0b111110
_MARKS = SEVERAL | TAG_BITS
_KEY_BITS = 0xFFFFFFFF ^ _MARKS
# Maximum records per key for pairwise comparison, overall and per chunk. Larger groups are kept unfiltered.
_FEW_HOLDERS, _FEW_IN_CHUNK = 48, 4
_MESSAGE_COLUMNS = ["bucket", "chunk", "keys", "ranks"]
_CHUNKS_PER_TASK = 4

# Returns the indices of the shared keys in an array of keys.
SharedKeyFilter = Callable[[np.ndarray], np.ndarray]
# Returns, for each shared key, a superset of the tag bits of all records that contain it.
TagLookup = Callable[[np.ndarray], np.ndarray]
# Compares two arrays of sketches row by row and returns whether each pair of records may be linked.
LinkPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


class KeyCounts(NamedTuple):
    """Distinct 64-bit hashes in ascending order, with a count for each.

    Hashes are truncated to their leading `key_bytes` bytes. Using fewer than eight reduces the shuffle size when
    occasional collisions are acceptable.
    """

    keys: np.ndarray
    counts: np.ndarray
    key_bytes: int = 8

    def of(self, keys: np.ndarray) -> np.ndarray:
        """Return the count for each key, or zero if the key is missing."""
        dropped_bits = np.uint64(64 - 8 * self.key_bytes)
        found, positions = find_hashes(self.keys, keys >> dropped_bits << dropped_bits)
        counts = np.zeros(len(keys), np.int64)
        counts[found] = self.counts[positions]
        return counts


class SharedKeyRanks(NamedTuple):
    """The ascending `ranks` of records with shared keys, each paired with the `highest` rank for one of those keys.

    Pairs are distinct. `indexed` is set if the record, or possibly another in its chunk, is indexed under such a key.
    """

    ranks: np.ndarray
    highest: np.ndarray
    indexed: np.ndarray


def map_with_counts(
    texts_df: DataFrame,
    text_bytes: int,
    count_keys: Callable[[pa.RecordBatch], KeyCounts],
    map_chunk: Callable[[pa.RecordBatch, KeyCounts], pa.Table],
    schema: str,
    least: int = 1,
    key_bytes: int = 8,
) -> Staged:
    """Apply `map_chunk(chunk, totals)` to each chunk of a numbered table (`row_id`, `text`, ...) and stage the result.

    `totals` contains the keys from `count_keys(chunk)` whose total count across all chunks is `least` or more.
    """
    spark = texts_df.sparkSession
    chunk_bytes = CHUNK_BYTES
    num_buckets = max(shuffle_partitions(spark), math.ceil(text_bytes / chunk_bytes))

    def build_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in slice_batches(batches, chunk_bytes):
            yield _build_count_requests(
                _name(chunk), count_keys(chunk), num_buckets, key_bytes
            )

    def serialize_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_serialize_chunk, slice_batches(batches, chunk_bytes))

    def build_responses(questions: pa.Table) -> pa.Table:
        return _build_count_responses(questions, least, key_bytes)

    def process_chunk(group: pa.Table) -> pa.Table:
        responses = group.select(["keys", "counts"]).drop_null()
        keys = _unpack_keys(responses["keys"], key_bytes)[0]
        counts = unpack_segments(responses["counts"], np.int64)[0]
        order = np.argsort(keys, kind="stable")
        return map_chunk(
            _deserialize_chunk(group), KeyCounts(keys[order], counts[order], key_bytes)
        )

    counts_schema = "chunk long, keys binary, counts binary"
    responses_df = (
        texts_df.mapInArrow(build_requests, f"bucket long, {counts_schema}")
        .groupBy("bucket")
        .applyInArrow(build_responses, counts_schema)
    )
    combined_df = texts_df.mapInArrow(
        serialize_chunks, "chunk long, rows binary"
    ).unionByName(responses_df, allowMissingColumns=True)
    # Both scans must use the same file splits, even if executors are added or removed during planning.
    with setting(
        spark,
        "spark.sql.files.minPartitionNum",
        str(spark.sparkContext.defaultParallelism),
    ):
        return settle(combined_df.groupBy("chunk").applyInArrow(process_chunk, schema))


def map_with_shared_keys(
    texts_df: DataFrame,
    text_bytes: int,
    extract_parts: Callable[[pa.RecordBatch], Iterable[tuple[np.ndarray, np.ndarray]]],
    extract_keys: Callable[
        [pa.RecordBatch, SharedKeyFilter, TagLookup],
        tuple[np.ndarray, np.ndarray, np.ndarray],
    ],
    may_link: LinkPredicate,
    map_chunk: Callable[[pa.RecordBatch, SharedKeyRanks], pa.Table],
    schema: str,
) -> Staged:
    """Like `map_with_counts`, but only find the indexed keys shared by multiple records and the highest rank for each.

    The first pass screens the (keys, tags) arrays from `extract_parts`, using four bytes per key. `extract_keys`
    receives lookups for the shared keys and their tags, and returns (keys, flags, records) for the second pass.
    A record is a row of 64-bit words: its rank followed by its sketch. A key counts as shared only between records
    that have different ranks and satisfy `may_link`. Both passes produce false positives but no false negatives.
    """
    spark = texts_df.sparkSession
    chunk_bytes = CHUNK_BYTES
    num_buckets = max(shuffle_partitions(spark), math.ceil(text_bytes / chunk_bytes))
    num_partitions = max(
        min(num_buckets, spark.sparkContext.defaultParallelism),
        num_buckets // _CHUNKS_PER_TASK,
    )
    message_schema = "bucket long, chunk long, keys binary, ranks binary"

    def request_screening(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in slice_batches(batches, chunk_bytes):
            yield from _build_screening_requests(
                _name(chunk), extract_parts(chunk), num_buckets
            ).to_batches()

    def request_ranks(chunk: pa.RecordBatch, responses: pa.Table) -> pa.Table:
        keys, flags, records = extract_keys(
            chunk, *_build_key_lookups(responses, num_buckets)
        )
        return _build_rank_requests(
            _name(chunk), _bucketed_keys(keys, num_buckets) | flags, records
        )

    def serialize_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_serialize_chunk, slice_batches(batches, chunk_bytes))

    def stage_responses(
        questions: DataFrame, build_responses: Callable[[pa.Table], pa.Table]
    ) -> Staged:
        return settle(
            questions.repartition(num_partitions, "bucket")
            .groupBy("bucket")
            .applyInArrow(build_responses, message_schema)
        )

    def map_with_responses(
        responses: Staged,
        func: Callable[[pa.RecordBatch, pa.Table], pa.Table],
        output_schema: str,
    ) -> DataFrame:
        def process_chunk(group: pa.Table) -> pa.Table:
            return func(
                _deserialize_chunk(group), group.select(_MESSAGE_COLUMNS).drop_null()
            )

        combined_df = texts_df.mapInArrow(
            serialize_chunks, "chunk long, rows binary"
        ).unionByName(responses.df, allowMissingColumns=True)
        return (
            combined_df.repartition(num_partitions, "chunk")
            .groupBy("chunk")
            .applyInArrow(process_chunk, output_schema)
        )

    # All scans must use the same file splits. Staging the responses frees each pass's shuffle data before the next.
    with setting(
        spark,
        "spark.sql.files.minPartitionNum",
        str(spark.sparkContext.defaultParallelism),
    ):
        shared_parts = stage_responses(
            texts_df.mapInArrow(request_screening, message_schema), _find_shared_parts
        )
        shared_keys = stage_responses(
            map_with_responses(shared_parts, request_ranks, message_schema),
            lambda requests: _find_shared_keys(requests, may_link),
        )
        return settle(
            map_with_responses(
                shared_keys,
                lambda chunk, responses: map_chunk(
                    chunk, _decode_shared_key_ranks(responses)
                ),
                schema,
            )
        )


def _bucket(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    return (keys >> 32) * np.uint64(num_buckets) >> 32


def _bucketed_keys(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    """Encode each key's bucket in the high 32 bits and its `_KEY_BITS` in the low 32, leaving room for the flags."""
    return _bucket(keys, num_buckets) << 32 | keys & _KEY_BITS


def _build_messages(
    bucket: np.ndarray,
    chunk: np.ndarray,
    offsets: np.ndarray,
    keys: np.ndarray,
    ranks=None,
) -> pa.Table:
    """Build one row per non-empty segment of a ragged array of keys. `ranks` has one row of 64-bit words per key."""
    ranks = np.empty((len(keys), 0), np.uint64) if ranks is None else ranks
    payload = pack_segments(keys.astype(np.uint32, copy=False), offsets), pack_segments(
        ranks.ravel(), offsets * ranks.shape[1]
    )
    messages = pa.table([bucket, chunk, *payload], _MESSAGE_COLUMNS)
    non_empty = np.diff(offsets) > 0
    return messages if non_empty.all() else messages.filter(non_empty)


def _partition_keys(
    parts: Iterable[tuple[np.ndarray, np.ndarray]], num_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the tagged low 32 bits of the `_bucketed_keys` encoding as a ragged array with one segment per bucket."""
    segments = [pa.array([], pa.large_binary())]
    for keys, tags in parts:
        bucket = _bucket(keys, num_buckets).view(np.int64)
        flagged_keys = keys.astype(np.uint32) & _KEY_BITS | tags
        flagged_keys = flagged_keys.take(
            np.argsort(bucket.astype(np.min_scalar_type(num_buckets)), kind="stable")
        )
        segments.append(
            pack_segments(
                flagged_keys,
                sizes_to_offsets(np.bincount(bucket, minlength=num_buckets)),
            ).cast(pa.large_binary())
        )
    segments, by_bucket = (
        pa.concat_arrays(segments),
        np.arange(num_buckets)[:, None] + np.arange(len(segments) - 1) * num_buckets,
    )
    flagged_keys, offsets = unpack_segments(segments.take(by_bucket.ravel()), np.uint32)
    return (
        np.require(flagged_keys, requirements="W"),
        offsets[np.arange(num_buckets + 1) * by_bucket.shape[1]],
    )


def _build_screening_requests(
    chunk: int, parts: Iterable[tuple[np.ndarray, np.ndarray]], num_buckets: int
) -> pa.Table:
    """Deduplicate a chunk's keys and merge their flags. Partitioning first leaves only small 32-bit arrays to sort."""
    flagged_keys, offsets = _partition_keys(parts, num_buckets)
    for start, stop in pairwise(offsets.tolist()):
        flagged_keys[start:stop].sort()
    is_first = np.ones(len(flagged_keys) + 1, bool)
    is_first[1:-1] = flagged_keys[1:] ^ flagged_keys[:-1] > _MARKS
    is_first[offsets] = True
    distinct_keys = flagged_keys[is_first[:-1]]
    duplicate_idx = np.flatnonzero(~is_first)
    np.bitwise_or.at(
        distinct_keys,
        duplicate_idx - 1 - np.arange(len(duplicate_idx)),
        flagged_keys[duplicate_idx] | SEVERAL,
    )
    return _build_messages(
        np.arange(num_buckets),
        np.full(num_buckets, chunk),
        offsets - np.searchsorted(duplicate_idx, offsets),
        distinct_keys,
    )


def _find_shared_parts(questions: pa.Table) -> pa.Table:
    """Filter first-pass requests to shared keys, plus a few false positives, and attach each key's combined tags."""
    requested_keys, offsets = unpack_segments(questions["keys"], np.uint32)
    sorted_keys = np.sort(requested_keys)
    same_as_next = sorted_keys[1:] ^ sorted_keys[:-1] <= _MARKS
    is_shared = sorted_keys & SEVERAL > 0
    is_shared[1:] |= same_as_next
    is_shared[:-1] |= same_as_next
    shared_keys = sorted_keys[np.flatnonzero(is_shared & (sorted_keys & TAG_BITS > 0))]
    candidate_idx = _build_prefilter(shared_keys)(requested_keys)
    tags = _build_tag_lookup(shared_keys)(requested_keys[candidate_idx])
    selected_idx = candidate_idx[tags > 0]
    tags = tags[tags > 0]
    return _build_messages(
        questions["bucket"],
        questions["chunk"],
        np.searchsorted(selected_idx, offsets),
        requested_keys[selected_idx] | tags,
    )


def _reduce_per_key(
    values: np.ndarray, key_offsets: np.ndarray, ufunc: np.ufunc
) -> np.ndarray:
    """Reduce the values in each key group delimited by `key_offsets`, and repeat the result for each of its records."""
    return np.repeat(
        reduce_segments(values, key_offsets, ufunc, values.dtype), np.diff(key_offsets)
    )


def _build_rank_requests(
    chunk: int, flagged_keys: np.ndarray, records: np.ndarray
) -> pa.Table:
    """Build second-pass requests, sending only the highest-ranked records of a hot key to avoid skew.

    The remaining records are deferred to a negative bucket reserved for this chunk.
    """
    order = np.argsort(flagged_keys)
    sizes = np.diff(run_offsets((flagged_keys := flagged_keys[order]) | _MARKS))
    hot_idx = np.flatnonzero(np.repeat(sizes > _FEW_IN_CHUNK, sizes))
    hot_offsets = sizes_to_offsets(sizes[sizes > _FEW_IN_CHUNK])
    ranks = records[order[hot_idx], 0]
    is_deferred = ranks < _reduce_per_key(ranks, hot_offsets, np.maximum)
    flagged_keys[hot_idx[~is_deferred]] = (
        _reduce_per_key(flagged_keys[hot_idx], hot_offsets, np.bitwise_or)[~is_deferred]
        | SEVERAL
    )
    deferred_payload = [
        pack_segments(values, np.array([0, len(values)]))
        for values in (flagged_keys[hot_idx[is_deferred]], ranks[is_deferred])
    ]

    flagged_keys, order = (
        np.delete(values, hot_idx[is_deferred]) for values in (flagged_keys, order)
    )
    offsets = run_offsets(bucket := (flagged_keys >> 32).view(np.int64))
    requests = _build_messages(
        bucket[offsets[:-1]],
        np.full(len(offsets) - 1, chunk),
        offsets,
        flagged_keys,
        records.take(order, 0),
    )
    return pa.concat_tables(
        [
            requests,
            pa.table([[-1 - chunk], [chunk], *deferred_payload], _MESSAGE_COLUMNS),
        ]
    )


def _find_shared_keys(questions: pa.Table, may_link: LinkPredicate) -> pa.Table:
    """Filter second-pass requests to shared keys, returning each record's rank and the highest rank for its key."""
    if questions["bucket"][0].as_py() < 0:
        return questions
    requested_keys, offsets = unpack_segments(questions["keys"], np.uint32)
    records = unpack_segments(questions["ranks"], np.uint64)[0].reshape(
        len(requested_keys), -1
    )
    positions = np.arange(len(requested_keys), dtype=np.uint64)
    order = (
        np.sort(requested_keys.astype(np.uint64) << 32 | positions).view(np.int64)
        & 0xFFFFFFFF
    )
    order = order[
        _has_link_candidate(requested_keys[order], records.take(order, 0), may_link)
    ]
    max_ranks = np.zeros(len(requested_keys), np.uint64)
    max_ranks[order] = _reduce_per_key(
        records[order, 0], run_offsets(requested_keys[order] | _MARKS), np.maximum
    )
    selected_idx = np.sort(order)
    payload = (
        np.searchsorted(selected_idx, offsets),
        requested_keys[selected_idx],
        np.column_stack([records[selected_idx, 0], max_ranks[selected_idx]]),
    )
    return _build_messages(questions["bucket"], questions["chunk"], *payload)


def _has_link_candidate(
    flagged_keys: np.ndarray, records: np.ndarray, may_link: LinkPredicate
) -> np.ndarray:
    """Return a mask of records that may link to another with the same key, where at least one of the two is indexed.

    `flagged_keys` must be sorted.
    """
    offsets = run_offsets(flagged_keys | _MARKS)
    ranks = records[:, 0].copy()
    sketches = records[:, 1:].copy()
    sizes = np.diff(offsets)
    group_ids = segment_ids(offsets)
    is_indexed = flagged_keys & INDEXED > 0

    def any_per_key(mask: np.ndarray) -> np.ndarray:
        result = np.zeros(len(sizes), bool)
        result[group_ids[np.flatnonzero(mask)]] = True
        return result

    has_multiple_ranks = any_per_key(
        (group_ids[1:] == group_ids[:-1]) & (ranks[1:] != ranks[:-1])
    )
    is_hot = any_per_key(flagged_keys & SEVERAL > 0) | has_multiple_ranks & (
        sizes > _FEW_HOLDERS
    )
    has_candidate = (is_hot & any_per_key(is_indexed))[group_ids]
    compare_idx = np.flatnonzero((has_multiple_ranks & ~is_hot)[group_ids])
    # Sort by the number of later records with the same key, so those with a pair at a given distance form a suffix.
    num_following = (offsets[group_ids[compare_idx] + 1] - compare_idx - 1).astype(
        np.min_scalar_type(_FEW_HOLDERS)
    )
    compare_idx = compare_idx[np.argsort(num_following, kind="stable")]
    for distance, start in enumerate(
        np.cumsum(np.bincount(num_following))[:-1].tolist(), start=1
    ):
        left = compare_idx[start:]
        right = compare_idx[start:] + distance
        left = left.compress(
            (is_indexed[left] | is_indexed[right])
            & ~(has_candidate[left] & has_candidate[right])
        )
        left = left[may_link(sketches.take(left, 0), sketches.take(left + distance, 0))]
        left = left[ranks[left] != ranks[left + distance]]
        has_candidate[left] = has_candidate[left + distance] = True
    return has_candidate


def _build_prefilter(known_keys: np.ndarray) -> SharedKeyFilter:
    """Build an approximate membership filter on a prefix of each key's low 32 bits. It rejects most unknown keys."""
    shift = 32 - min(len(known_keys).bit_length() + 3, 24)
    occupied = np.zeros(1 << 32 - shift, bool)
    occupied[known_keys.astype(np.uint32) >> shift] = True
    return lambda keys: np.flatnonzero(
        occupied.take(keys.astype(np.uint32, copy=False) >> shift)
    )


def _build_tag_lookup(known_keys: np.ndarray) -> TagLookup:
    """Build a hash table from keys to tags, merging the tags of colliding keys.

    Most false positives from `_build_prefilter` map to an empty slot.
    """
    slot_bits = min(len(known_keys).bit_length() + 4, 24)

    def hash_to_slots(flagged_keys: np.ndarray) -> np.ndarray:
        return ((flagged_keys | _MARKS) * HASH_MULTIPLIER >> 64 - slot_bits).view(
            np.int64
        )

    tags = np.zeros(1 << slot_bits, np.uint8)
    np.bitwise_or.at(
        tags, hash_to_slots(known_keys), known_keys.astype(np.uint8) & TAG_BITS
    )
    return lambda flagged_keys: tags.take(hash_to_slots(flagged_keys))


def _decode_response_keys(responses: pa.Table) -> np.ndarray:
    low_bits, offsets = unpack_segments(responses["keys"], np.uint32)
    return (
        np.repeat(to_numpy(responses["bucket"]).astype(np.uint64), np.diff(offsets))
        << 32
        | low_bits
    )


def _build_key_lookups(
    responses: pa.Table, num_buckets: int
) -> tuple[SharedKeyFilter, TagLookup]:
    shared_keys = _decode_response_keys(responses)
    lookup_tags = _build_tag_lookup(shared_keys)
    return _build_prefilter(shared_keys), lambda keys: lookup_tags(
        _bucketed_keys(keys, num_buckets)
    )


def _decode_shared_key_ranks(messages: pa.Table) -> SharedKeyRanks:
    is_deferred = to_numpy(messages["bucket"]) < 0
    responses = messages.filter(~is_deferred).sort_by("bucket")
    deferred = messages.filter(is_deferred)
    keys, (ranks, max_ranks) = (
        _decode_response_keys(responses),
        unpack_segments(responses["ranks"], np.uint64)[0].reshape(-1, 2).T,
    )
    deferred_keys, deferred_ranks = (
        unpack_segments(deferred[name], np.uint64)[0] for name in ("keys", "ranks")
    )
    starts, ends = (
        np.searchsorted(keys | _MARKS, deferred_keys | _MARKS, side)
        for side in ("left", "right")
    )
    shared_idx = np.flatnonzero(starts < ends)
    columns = {
        "rank": np.append(ranks, deferred_ranks[shared_idx]),
        "highest": np.append(max_ranks, max_ranks[starts[shared_idx]]),
        "indexed": np.append(keys, deferred_keys[shared_idx]) & INDEXED > 0,
    }
    pairs = (
        pa.table(columns)
        .group_by(["rank", "highest"], use_threads=False)
        .aggregate([("indexed", "any")])
    )
    return SharedKeyRanks(
        *map(
            to_numpy,
            pairs.sort_by("rank").select(["rank", "highest", "indexed_any"]).columns,
        )
    )


def _name(chunk: pa.RecordBatch) -> int:
    return chunk["row_id"][0].as_py()


def _build_count_requests(
    chunk: int, local_counts: KeyCounts, num_buckets: int, key_bytes: int
) -> pa.RecordBatch:
    bucket = (
        (local_counts.keys >> np.uint64(32)) * np.uint64(num_buckets) >> np.uint64(32)
    ).view(np.int64)
    offsets = run_offsets(bucket)
    return pa.record_batch(
        {
            "bucket": bucket[offsets[:-1]],
            "chunk": np.full(len(offsets) - 1, chunk),
            "keys": _pack_keys(local_counts.keys, offsets, key_bytes),
            "counts": pack_segments(local_counts.counts.astype(np.uint32), offsets),
        }
    )


def _build_count_responses(questions: pa.Table, least: int, key_bytes: int) -> pa.Table:
    keys, offsets = _unpack_keys(questions["keys"], key_bytes)
    group_ids = np.unique(keys, return_inverse=True)[1]
    totals = np.bincount(
        group_ids, unpack_segments(questions["counts"], np.uint32)[0]
    ).astype(np.int64)[group_ids]
    selected_idx = np.flatnonzero(totals >= least)
    offsets = np.searchsorted(selected_idx, offsets)
    columns = {
        "keys": _pack_keys(keys[selected_idx], offsets, key_bytes),
        "counts": pack_segments(totals[selected_idx], offsets),
    }
    return pa.table({"chunk": questions["chunk"], **columns}).filter(
        np.diff(offsets) > 0
    )


def _pack_keys(keys: np.ndarray, offsets: np.ndarray, key_bytes: int) -> pa.Array:
    return pack_segments(
        keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, -key_bytes:].ravel(),
        offsets * key_bytes,
    )


def _unpack_keys(
    column: pa.ChunkedArray, key_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    leading_bytes, offsets = unpack_segments(column, np.uint8)
    padded = np.zeros((len(leading_bytes) // key_bytes, 8), np.uint8)
    padded[:, -key_bytes:] = leading_bytes.reshape(-1, key_bytes)
    return padded.view("<u8").ravel(), offsets // key_bytes


def _serialize_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, chunk.schema, options=options) as stream:
        stream.write_batch(chunk)
    return pa.record_batch(
        {"chunk": [_name(chunk)], "rows": [sink.getvalue().to_pybytes()]}
    )


def _deserialize_chunk(group: pa.Table) -> pa.RecordBatch:
    serialized = group["rows"].drop_null()
    if len(serialized) != 1:
        raise RuntimeError("The table changed while it was being read")
    return pa.ipc.open_stream(serialized[0].as_buffer()).read_next_batch()
