"""Exact and near-duplicate line removal using a partition-based edit-distance join (Li, Deng, Wang and Feng, 2011).

A line that allows k edits is split into k + 1 segments, so any near duplicate contains one segment unchanged, close to
its original position. Longer lines allow more edits and have more segments; all lines in a narrow length *band* use the
same segment width. Each line is indexed by its segments, keyed by band and approximate position, and probes the index
with every substring that could be a segment of a line of equal or shorter length.

That yields about one probe per character, which is too many to shuffle. The first pass therefore keys a wide substring
only by the part starting at its *anchor*, one of its first few positions, selected by content. Equal substrings have
equal partial keys, while overlapping ones mostly select the same anchor and collapse into one probe. Shared partial keys
are tagged with their offsets from the segment starts, and the second pass compares only the full substrings at those
offsets. Each carries a *signature* of its line, which filters out most lines that only share a phrase. The remaining
lines carry their text into the join. Exact duplicates need only a digest.

Near duplicates share most of their keys, so each line gets a random rank, and keys with the same highest-ranked line
are merged into one bucket identified by that rank. Each line is compared with the hubs of its buckets. Buckets that
still span several components are then split into tiles, which receive each line's text once regardless of how many
pairs it is in. A line just outside the edit limit of many other lines must still be compared with each of them there.
"""

from collections.abc import Callable, Iterator
from contextvars import copy_context
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    expr,
    first,
    isnotnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    split,
    when,
)

from rowtally.llm import buckets
from rowtally.llm.arrays import (
    HASH_MULTIPLIER,
    to_list_array,
    sizes_to_offsets,
    find_hashes,
    segment_ids,
    concat_ranges,
    reduce_segments,
    run_offsets,
    scattered,
    to_numpy,
)
from rowtally.llm.corpus import (
    join_lookup,
    assign_row_ids,
    document_sort_key,
    setting,
    settle,
)
from rowtally.llm.counts import (
    INDEXED,
    SEVERAL,
    TAG_BITS,
    SharedKeyFilter,
    TagLookup,
    SharedKeyRanks,
    map_with_shared_keys,
)
from rowtally.llm.text import (
    to_code_points,
    has_word,
    hash_strings,
    iter_text_slices,
    split_lines,
    to_valid_utf8,
)
from rowtally.operators.components import connected_components
from rowtally.operators.graph_kernels import local_roots
from rowtally.operators.lookup import lookup_join
from rowtally.session import shuffle_partitions
from rowtally.sources.scratch import Staged, scratch_scope

# Each histogram word of a line's sketch packs seven character counts, each modulo 128 in a nine-bit field.
_TALLY_WORDS = ["tallies_0", "tallies_1", "tallies_2"]
_TALLY_SHIFTS = range(0, 63, 9)
_SKETCH_COLUMNS = [*_TALLY_WORDS, "pairs"]
_SKETCH_DDL = ", ".join(f"{column}: long" for column in _SKETCH_COLUMNS)
_PROFILE_DDL = f"struct<line: string, {_SKETCH_DDL}, keys: array<struct<key: long, indexed: boolean>>>"
# Substrings at least this wide are anchored at one of their first five positions.
_ANCHORED_WIDTH, _ANCHOR_PLACES = 17, 5
# A signature occupies two words: the capped line length and a character histogram with counts modulo 256.
_OUTLINE_LENGTH, _OUTLINE_TALLIES = 0xFFFF, 14
# Hashing uses one byte per character, so a machine word holds this many characters.
_WORD_CHARS = 8
# Key generation allocates several arrays as long as the text, so it runs on small slices.
_SLICE_BYTES = 256 << 10
# Approximate bit vector size for verifying pairs in parallel, and the number of columns between early-exit checks.
_VECTOR_BYTES, _STRETCH = 8 << 10, 32
# The longest line determines the number of steps, so pairs are verified in batches of this size to amortize them.
_VERIFY_BATCH_BYTES = 4 << 20
# With at least this many pairs, bands that fit in a machine word are faster to process as an array of words.
_MIN_VECTORIZED_PAIRS = 128
# At or above this edit limit, the banded computation is expensive enough to prefilter pairs by their blocks.
_PREFILTER_EDIT_THRESHOLD = 31
# Approximate bytes of tiles a task loads at once, and the approximate number of pairs it processes per block.
_BUNDLE_BYTES, _BLOCK_PAIRS = 16 << 20, 1 << 18
# Verification is vectorized, so a task is only worth launching for about this many characters of candidate pairs.
_TASK_CHARS = 16 << 20
# When sizing tiles, a line counts as one extra row per this many characters.
_ROW_CHARS = 256
# A line's likeliest candidates are verified first, in rounds ending at these ranks. Already connected pairs are skipped.
_ROUND_LIMITS = 1, 8, 64, np.inf
# Staged lines and postings are much smaller with zstd compression.
_ZSTD_COMPRESSION_CONF = "spark.sql.parquet.compression.codec", "zstd"


class RepeatedLines:
    """Cluster the lines of a (`doc_id`, `text`) table by edit distance.

    Two lines match if their distance is within `edit_percent` percent of the longer line's length or within `max_edits`.
    An edit inserts, deletes or substitutes a character. Lines are delimited by line feeds and can be any length. Lines
    shorter than `min_chars` characters match only exact duplicates, since a few edits would change them entirely.
    Blank lines never match. A cluster's *first* line is the earliest one in the document with the smallest id; null
    ids sort last, and ties between rows with the same id are broken by table order.
    """

    def __init__(
        self,
        docs_df: DataFrame,
        max_edits: int = 2,
        min_chars: int = 20,
        edit_percent: int = 5,
    ):
        if not 0 <= max_edits < min_chars:
            raise ValueError(
                "The number of edits must be at least 0 and less than min_chars"
            )
        if not 0 <= edit_percent <= 25:
            raise ValueError("The share of edits must lie between 0 and 25 percent")
        self._segments = segments = _Segments(max_edits, min_chars, edit_percent)
        self._corpus = assign_row_ids(docs_df, octet_length("text"))
        texts_df = self._corpus.df.select(
            "row_id", expr("bigint(row.doc_id) AS doc_id"), to_valid_utf8("row.text")
        )
        schema = f"row_id long, doc_id long, line_no long, digest binary, profile {_PROFILE_DDL}"
        # Only data staged in the outer context outlives this scratch scope.
        outer_context = copy_context()
        with scratch_scope(docs_df.sparkSession), setting(
            docs_df.sparkSession, *_ZSTD_COMPRESSION_CONF
        ):
            callbacks = (
                segments.marked_parts,
                segments.ranked_keys,
                segments.outlines_allow,
                _suspects,
            )
            candidates = map_with_shared_keys(
                texts_df, self._corpus.size, *callbacks, schema
            )
            self._suspects = outer_context.run(settle, candidates.df.drop("profile"))
            self._lines = outer_context.run(settle, _distinct_lines(candidates.df))

    def repeats(self) -> DataFrame:
        """Return (`doc_id`, `line_no`, `first_doc_id`, `first_line_no`, `exact`) for all but each cluster's first line."""
        return self._repeats().drop("row_id")

    def removed(self) -> DataFrame:
        """Return (`row`, `text`, `removed_lines`, `n_exact`, `n_near`) per row, with `repeats` removed from `text`.

        Line numbers are zero-based. Null text stays null, and text with every line removed becomes an empty string.
        Empty input produces an empty result.
        """
        removals_df = (
            self._repeats()
            .groupBy("row_id")
            .agg(
                expr("sort_array(collect_list(int(line_no))) AS gone"),
                count_if("exact").alias("n_exact"),
            )
        )
        joined_df = self._corpus.join(settle(removals_df), "left")
        joined_df = joined_df.withColumn(
            "lines", when(isnotnull("gone"), split("row.text", "\n"))
        )
        retained_lines_sql = "transform(array_except(sequence(0, array_size(lines) - 1), gone), line_no -> lines[line_no])"
        return joined_df.selectExpr(
            "row",
            f"if(gone IS NULL, row.text, array_join({retained_lines_sql}, '\\n')) AS text",
            "coalesce(gone, array()) AS removed_lines",
            "coalesce(n_exact, 0) AS n_exact",
            "coalesce(array_size(gone) - n_exact, 0) AS n_near",
        )

    def _repeats(self) -> DataFrame:
        nodes = self._lines.narrowed(
            self._lines.df.select("node", "digest", "first", "count")
        )
        profiled_df = self._lines.df.where("line IS NOT NULL")
        spark = nodes.df.sparkSession
        outer_context = copy_context()
        with scratch_scope(spark), setting(spark, *_ZSTD_COMPRESSION_CONF):
            labeled_df = join_lookup(
                nodes, self._linked(self._lines.narrowed(profiled_df)), "node", "left"
            )
            duplicates_df = labeled_df.where("count > 1 OR component IS NOT NULL")
            clustered = outer_context.run(
                settle,
                duplicates_df.withColumn("component", coalesce("component", "node")),
            )
        first_lines = settle(
            clustered.df.groupBy("component").agg(F.min("first").alias("head"))
        )
        digest_lookup = settle(
            join_lookup(clustered, first_lines, "component").select(
                "digest", "count", "head"
            )
        )
        occurrences_df = lookup_join(
            self._suspects.df, digest_lookup, "digest", key_counts=digest_lookup.df
        )
        return occurrences_df.where(
            "row_id != head.row_id OR line_no != head.line_no"
        ).selectExpr(
            "row_id",
            "doc_id",
            "line_no",
            "head.doc_id AS first_doc_id",
            "head.line_no AS first_line_no",
            "digest = head.digest AS exact",
        )

    def _linked(self, lines: Staged) -> Staged:
        """Return (`node`, `component`) for each distinct line that has a near duplicate."""
        entry_sql = f"struct(count, node, length(line) AS length, {', '.join(_SKETCH_COLUMNS)}) AS entry"
        entries_df = lines.df.selectExpr(entry_sql, "keys").where(
            col("entry.length") >= self._segments.min_chars
        )
        postings = entries_df.selectExpr("entry", "array_max(keys.key) AS top", "keys")
        postings = buckets.with_hubs(
            postings.selectExpr("entry", "top", "inline(keys)", "1 AS members")
        )
        edges = self._verified(
            settle(buckets.hub_pairs(postings, self._may_link())), lines
        )
        components = connected_components(edges.df, edges.rows)

        node_postings = postings.narrowed(
            postings.df.selectExpr(
                "entry.node AS node", "key", "top", "indexed", "entry"
            )
        )
        labeled_postings = settle(buckets.with_components(node_postings, components))
        return buckets.merge_components(
            components, self._crossing_links(labeled_postings, lines)
        )

    def _crossing_links(self, postings: Staged, lines: Staged) -> Staged:
        """Return enough edges (`a`, `b`) to merge all components that have near duplicates in each other.

        Text is joined only for lines that pass the sketch filters.
        """
        segments = self._segments
        columns = ["tile", "party", "node", "component", "key", "top", "indexed"]
        tiles_df = buckets.cross_component_tiles(
            postings, expr(f"entry.length div {_ROW_CHARS} + 1")
        )
        tiles_df = tiles_df.select(
            *columns, *[f"entry.{name}" for name in ("length", *_SKETCH_COLUMNS)]
        )
        schema = f"{tiles_df.schema.toDDL()}, partners long"
        n_tasks = shuffle_partitions(tiles_df.sparkSession)
        paired = _map_tiles(
            tiles_df,
            postings.bytes,
            n_tasks,
            lambda rows: _TileBatch(rows, segments).paired(),
            schema,
        )
        paired = settle(
            paired, chars=F.sum("length"), work=expr("sum(double(length) * partners)")
        )
        if not paired.rows:
            return paired.narrowed(paired.df.selectExpr("node AS a", "node AS b"))
        texts_df = join_lookup(
            paired, lines.narrowed(lines.df.select("node", "line")), "node"
        )
        size = paired.bytes + paired.metrics["chars"]
        n_tasks = min(n_tasks, int(paired.metrics["work"]) // _TASK_CHARS + 1)
        return settle(
            _map_tiles(
                texts_df,
                size,
                n_tasks,
                lambda rows: _TileBatch(rows, segments).links(),
                "a long, b long",
            )
        )

    def _may_link(self) -> Column:
        """Build a predicate that prefilters candidate pairs by length and sketch.

        An edit changes at most two character counts, or one count and the length, by one each, and four bigram counts.
        """
        max_edits, _, edit_percent = self._segments
        limit_sql = f"greatest({max_edits}, greatest(a.length, b.length) * {edit_percent}L div 100)"
        distance_sql = " + ".join(
            _histogram_distance_sql(f"a.{column}", f"b.{column}")
            for column in _TALLY_WORDS
        )
        return expr(
            f"abs(a.length - b.length) <= {limit_sql} AND bit_count(a.pairs ^ b.pairs) <= 4 * {limit_sql}"
            f" AND abs(a.length - b.length) + {distance_sql} <= 2 * {limit_sql}"
        )

    def _verified(self, pairs: Staged, lines: Staged) -> Staged:
        segments = self._segments

        @arrow_udf("boolean")
        def is_near_duplicate(left: pa.Array, right: pa.Array) -> pa.Array:
            limits = segments.edits(np.maximum(_lengths(left), _lengths(right)))
            return pa.array(batch_within_edit_distance(left, right, limits))

        for side in "ab":
            texts = lines.narrowed(
                lines.df.selectExpr(f"node AS {side}", f"line AS {side}_line")
            )
            pairs = pairs.narrowed(join_lookup(pairs, texts, side))
        return settle(
            pairs.df.where(is_near_duplicate("a_line", "b_line")).select("a", "b")
        )


def _distinct_lines(candidates_df: DataFrame) -> DataFrame:
    lines_df = candidates_df.groupBy("digest").agg(
        F.min(document_sort_key("line_no", "digest")).alias("first"),
        count("*").alias("count"),
        first("profile", ignorenulls=True).alias("profile"),
    )
    return lines_df.select(
        "*", "profile.*", monotonically_increasing_id().alias("node")
    ).drop("profile")


def _map_tiles(
    tiles_df: DataFrame,
    size: int,
    n_tasks: int,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `func` to batches of whole tiles in at least `n_tasks` tasks. `size` is the estimated total in bytes."""
    n_tasks = max(n_tasks, size // _BUNDLE_BYTES + 1)
    partitioned_df = tiles_df.withColumn(
        "bundle", pmod("tile", lit(n_tasks))
    ).repartition(n_tasks, "bundle")
    return partitioned_df.groupBy("bundle").applyInArrow(
        lambda rows: func(rows.drop_columns("bundle")), schema
    )


class _TileBatch:
    """The postings for a batch of complete tiles."""

    def __init__(self, rows: pa.Table, segments: "_Segments"):
        self._rows = rows.sort_by(
            [("tile", "ascending"), ("party", "ascending")]
        ).combine_chunks()
        self._lengths = to_numpy(self._rows["length"]).astype(np.int64)
        self._edits = segments.edits(self._lengths)
        self._classes = np.unique(
            to_numpy(self._rows["component"]), return_inverse=True
        )[1]

    def paired(self) -> pa.Table:
        """Return the rows that appear in a candidate pair, with their pair count in `partners`."""
        pair_counts = np.zeros(len(self._rows), np.int64)
        for pairs in self._candidates():
            np.add.at(pair_counts, np.concatenate(pairs), 1)
        return self._rows.append_column("partners", pa.array(pair_counts)).filter(
            pair_counts > 0
        )

    def links(self) -> pa.Table:
        """Return edges (`a`, `b`) between near duplicates, skipping most pairs that are already connected."""
        lines = self._rows["line"].combine_chunks()
        edges = [np.empty((2, 0), np.int64)]
        (points, offsets), histograms = to_code_points(lines), _bigram_histograms(lines)
        for pairs in map(np.array, self._candidates()):
            distances = _bigram_histogram_distance(histograms, pairs)
            passed = np.flatnonzero(distances <= 4 * self._edits[pairs].max(axis=0))
            pairs = pairs[:, passed[np.lexsort((distances[passed], pairs[0, passed]))]]
            ranks = np.arange(pairs.shape[1]) - np.searchsorted(pairs[0], pairs[0])
            for start, stop in pairwise((0, *_ROUND_LIMITS)):
                batch = pairs[
                    :,
                    (start <= ranks)
                    & (ranks < stop)
                    & np.not_equal(*self._classes[pairs]),
                ]
                is_match = _within_limits(
                    points,
                    offsets[batch],
                    self._lengths[batch],
                    self._edits[batch].max(axis=0),
                )
                edges.append(batch[:, is_match])
                self._join(edges[-1])
        return pa.table(
            list(to_numpy(self._rows["node"])[np.hstack(edges)]), ["a", "b"]
        )

    def _join(self, pairs: np.ndarray) -> None:
        for roots in local_roots(
            [pa.record_batch(list(self._classes[pairs]), ["left", "right"])], 1
        ):
            root_by_component = np.arange(len(self._classes))
            root_by_component[to_numpy(roots["node"])] = to_numpy(roots["root"])
            self._classes = root_by_component[self._classes]

    def _candidates(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield blocks of row pairs that share a tile, differ in `party` and pass the prefilters."""
        tile_offsets = run_offsets(to_numpy(self._rows["tile"]))
        party_offsets = np.union1d(
            tile_offsets, run_offsets(to_numpy(self._rows["party"]))
        )
        party_ends = party_offsets[1:][segment_ids(party_offsets)]
        tile_ends = tile_offsets[1:][segment_ids(tile_offsets)]
        for start, stop in pairwise(
            run_offsets(
                sizes_to_offsets(tile_ends - party_ends)[:-1] // _BLOCK_PAIRS
            ).tolist()
        ):
            sizes = tile_ends[start:stop] - party_ends[start:stop]
            a = np.repeat(np.arange(start, stop), sizes)
            b = concat_ranges(party_ends[start:stop], sizes)
            for predicate in (self._pairs_allow, self._meet_here, self._tallies_allow):
                passed = np.flatnonzero(predicate(a, b))
                a, b = a[passed], b[passed]
            if len(a):
                yield a, b

    def _meet_here(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return a mask of the cross-component pairs to compare in this bucket.

        Lines with the same `top` bucket are compared there; others are compared wherever the shorter line is indexed.
        """
        key, top, indexed = (
            to_numpy(self._rows[name]) for name in ("key", "top", "indexed")
        )
        length_diff = self._lengths[b] - self._lengths[a]
        shorter_indexed = indexed[a] & (length_diff >= 0) | indexed[b] & (
            length_diff <= 0
        )
        return np.where(top[a] == top[b], top[a] == key[a], shorter_indexed) & (
            self._classes[a] != self._classes[b]
        )

    def _pairs_allow(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        bigram_bits = to_numpy(self._rows["pairs"]).view(np.uint64)
        return np.bitwise_count(bigram_bits[a] ^ bigram_bits[b]) <= 4 * np.maximum(
            self._edits[a], self._edits[b]
        )

    def _tallies_allow(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        low_bits = sum(1 << shift for shift in _TALLY_SHIFTS)
        limits = np.maximum(self._edits[a], self._edits[b])
        distance = length_diff = np.abs(self._lengths[a] - self._lengths[b])
        for words in (to_numpy(self._rows[name]) for name in _TALLY_WORDS):
            differences = (words[a] | low_bits << 7) - words[b]
            sign_bits = differences >> 6 & low_bits
            distance = (
                distance
                + ((differences & low_bits * 127 ^ sign_bits * 127) + sign_bits) % 511
            )
        return (length_diff <= limits) & (distance <= 2 * limits)


def within_edit_distance(left: str, right: str, limit: int) -> bool:
    """Return whether the edit distance is at most `limit`, using banded bit vectors (Myers, 1999; Hyyrö, 2003).

    Each bit represents a diagonal of the distance matrix. The band moves down one row per column, and the distance
    is tracked along the diagonal ending in the last cell, where it never decreases.
    """
    longer, shorter = (left, right) if len(left) >= len(right) else (right, left)
    distance = len(longer) - len(shorter)
    if distance > limit:
        return False
    band_mask = (1 << 2 * limit + 1) - 1
    bottom_row_bit = 1 << 2 * limit
    target_bit = 1 << limit + distance
    v_pos, v_neg = band_mask >> limit << limit, 0
    # Maps each character to the column where it last entered the band and its match mask at that column.
    char_masks: dict[str, tuple[int, int]] = {}
    for column in range(-limit, len(shorter)):
        if column + limit < len(longer):
            last_column, bits = char_masks.get(longer[column + limit], (column, 0))
            char_masks[longer[column + limit]] = (
                column,
                bits >> column - last_column | bottom_row_bit,
            )
        if column < 0:
            continue
        last_column, bits = char_masks.get(shorter[column], (column, 0))
        match_mask = bits >> column - last_column
        diag_zero = (
            ((match_mask & v_pos) + v_pos ^ v_pos) | match_mask | v_neg
        ) & band_mask
        if not diag_zero & target_bit and (distance := distance + 1) > limit:
            return False
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = diag_zero & v_pos
        v_pos = (h_neg | ~(diag_zero >> 1 | h_pos)) & band_mask
        v_neg = diag_zero >> 1 & h_pos
    return True


def batch_within_edit_distance(
    left: pa.Array, right: pa.Array, limits: np.ndarray
) -> np.ndarray:
    """Evaluate `within_edit_distance` for many pairs, packing their bands into one bit vector to advance in parallel."""
    is_match = np.zeros(len(limits), bool)
    for span in iter_text_slices(left, _VERIFY_BATCH_BYTES):
        points, offsets = to_code_points(pa.concat_arrays([left[span], right[span]]))
        is_match[span] = _within_limits(
            points,
            offsets[:-1].reshape(2, -1),
            np.diff(offsets).reshape(2, -1),
            limits[span],
        )
    return is_match


def _within_limits(
    points: np.ndarray, starts: np.ndarray, lengths: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Check pairs of lines in `points` against their edit limits. `starts` and `lengths` have one row per pair side."""
    is_match = np.zeros(len(limits), bool)
    starts, lengths = (
        np.where(lengths[0] < lengths[1], values[::-1], values)
        for values in (starts, lengths)
    )
    # A lane has one bit per diagonal reachable within the edit limit, plus a guard bit for carries.
    lane_bytes = np.where(
        lengths[0] - lengths[1] <= limits, 1 << np.frexp((limits + 1) // 8)[1], 0
    )
    wide_pairs = np.flatnonzero(
        (lane_bytes > 0) & (limits >= _PREFILTER_EDIT_THRESHOLD)
    )
    for start, stop in pairwise(
        run_offsets(
            sizes_to_offsets(lengths[0, wide_pairs])[:-1] // _SLICE_BYTES
        ).tolist()
    ):
        batch = wide_pairs[start:stop]
        lane_bytes[batch] *= (
            _count_missing_blocks(points, starts[:, batch], lengths[:, batch])
            <= limits[batch]
        )
    for size in np.unique(lane_bytes[lane_bytes > 0]).tolist():
        pairs = np.flatnonzero(lane_bytes == size)
        for batch in np.array_split(pairs, len(pairs) * size // _VECTOR_BYTES + 1):
            kernel = (
                _within_limits_word_lanes
                if size <= 8 and len(batch) >= _MIN_VECTORIZED_PAIRS
                else _within_limits_bit_lanes
            )
            is_match[batch] = kernel(
                points, starts[:, batch], lengths[:, batch], limits[batch], 8 * size
            )
    return is_match


def _count_missing_blocks(
    points: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Count the disjoint blocks of each pair's first line that are definitely absent from the second.

    An edit affects at most one block, so this is a lower bound on the edit distance.
    """
    spans = zip(starts.ravel().tolist(), (starts + lengths).ravel().tolist())
    words = _words(
        np.concatenate([points[start:stop] for start, stop in spans]).astype(np.uint8)
    )
    offsets = sizes_to_offsets(lengths[0])
    n_blocks = lengths[0] // _WORD_CHARS
    hash_bits = len(words).bit_length() + 1

    def hash_to_slots(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
        pair_salts = np.repeat(
            np.arange(len(counts), dtype=np.uint64) * HASH_MULTIPLIER, counts
        )
        return ((words + pair_salts) * HASH_MULTIPLIER >> 64 - hash_bits).view(np.int64)

    absent = np.ones(1 << hash_bits, bool)
    absent[hash_to_slots(words[offsets[-1] :], lengths[1])] = False
    block_starts = (
        np.repeat(offsets[:-1], n_blocks)
        + concat_ranges(np.zeros_like(n_blocks), n_blocks) * _WORD_CHARS
    )
    return reduce_segments(
        absent[hash_to_slots(words[block_starts], n_blocks)], sizes_to_offsets(n_blocks)
    )


def _within_limits_word_lanes(
    points: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    limits: np.ndarray,
    width: int,
) -> np.ndarray:
    """Run the same check as `_within_limits_bit_lanes` with one machine word per lane."""
    dtype = np.dtype(f"u{width // 8}")
    distances = lengths[0] - lengths[1]
    n_upper = (limits - distances) // 2
    n_diagonals = int(limits.max()) + 1
    targets = (1 << n_upper + distances).astype(dtype)
    v_pos = (-1 << n_upper).astype(dtype)
    v_neg = np.zeros(len(limits), dtype)
    active = np.arange(len(limits))
    columns = np.arange(_STRETCH + n_diagonals - 1)[:, None]
    while len(active) and len(points):
        longer = points.take(starts[0, active] - n_upper[active] + columns, mode="clip")
        if not columns[0, 0]:
            longer[columns < n_upper] = 0xFFFFFFFF
        shorter = points.take(starts[1, active] + columns[:_STRETCH], mode="clip")
        diag_zeros = np.zeros(shorter.shape, dtype)
        for bit_offset in range(0, n_diagonals, 8):
            matches = np.zeros(shorter.shape, np.uint8)
            for bit in reversed(range(bit_offset, min(bit_offset + 8, n_diagonals))):
                matches += matches
                matches += (longer[bit : bit + _STRETCH] == shorter).view(np.uint8)
            diag_zeros |= matches.astype(dtype) << bit_offset
        for diag_zero in diag_zeros:
            diag_zero |= ((diag_zero & v_pos) + v_pos ^ v_pos) | v_neg
            h_pos = v_neg | ~(diag_zero | v_pos)
            diag_shifted = diag_zero >> 1
            v_pos = diag_zero & v_pos | ~(diag_shifted | h_pos)
            v_neg = diag_shifted & h_pos
        distances[active] += (
            (diag_zeros & targets[active] == 0)
            & (columns[:_STRETCH] < lengths[1, active])
        ).sum(0, np.uint8)
        columns = columns + _STRETCH
        still_active = (distances[active] <= limits[active]) & (
            columns[0] < lengths[1, active]
        )
        active = active[still_active]
        v_pos = v_pos[still_active]
        v_neg = v_neg[still_active]
    return distances <= limits


def _within_limits_bit_lanes(
    points: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    limits: np.ndarray,
    width: int,
) -> np.ndarray:
    """Check edit limits with one `width`-bit lane per band. `starts` and `lengths` hold the longer lines in row 0."""

    def pack_lanes(lanes: np.ndarray) -> int:
        return int.from_bytes(lanes.tobytes(), "little")

    def unpack_lanes(vectors: list[int], n_lanes: int) -> np.ndarray:
        buffer = b"".join(
            bits.to_bytes(n_lanes * width // 8, "little") for bits in vectors
        )
        return np.frombuffer(buffer, np.uint8).reshape(len(vectors), n_lanes, -1)

    distances = lengths[0] - lengths[1]
    n_upper = (limits - distances) // 2
    targets = n_upper + distances
    active = np.arange(len(limits))
    columns = np.arange(_STRETCH)
    bit = np.arange(width)
    lane_mask = np.packbits(bit < width - 1, bitorder="little")
    v_pos = pack_lanes(
        np.packbits(bit >= n_upper[:, None], axis=1, bitorder="little") & lane_mask
    )
    v_neg = 0
    while len(active) and len(points):
        rows = np.arange(columns[0], columns[-1] + width) - n_upper[active, None]
        longer = np.where(
            rows < 0,
            np.uint32(0xFFFFFFFF),
            points.take(starts[0, active, None] + rows, mode="clip"),
        )
        shorter = points.take(starts[1, active] + columns[:, None], mode="clip")
        matches = np.equal(
            sliding_window_view(longer, width, axis=1).swapaxes(0, 1),
            shorter[:, :, None],
            order="C",
        )
        band_mask = pack_lanes(np.tile(lane_mask, len(active)))
        diag_zeros = []
        for match_mask in map(
            pack_lanes,
            np.packbits(matches.reshape(_STRETCH, -1), axis=1, bitorder="little"),
        ):
            diag_zeros.append(
                diag_zero := (
                    ((match_mask & v_pos) + v_pos ^ v_pos) | match_mask | v_neg
                )
                & band_mask
            )
            h_pos = v_neg | band_mask ^ (diag_zero | v_pos)
            diag_shifted = diag_zero >> 1 & band_mask
            v_pos = diag_zero & v_pos | band_mask ^ (diag_shifted | h_pos)
            v_neg = diag_shifted & h_pos
        unchanged = (
            unpack_lanes(diag_zeros, len(active))[
                :, np.arange(len(active)), targets[active] // 8
            ]
            >> targets[active] % 8
            & 1
        )
        distances[active] += (
            (unchanged == 0) & (columns[:, None] < lengths[1, active])
        ).sum(axis=0)
        columns = columns + _STRETCH
        still_active = (distances[active] <= limits[active]) & (
            columns[0] < lengths[1, active]
        )
        v_pos, v_neg = map(
            pack_lanes, unpack_lanes([v_pos, v_neg], len(active))[:, still_active]
        )
        active = active[still_active]
    return distances <= limits


class _Segments(NamedTuple):
    """The segmentation scheme that generates join keys for candidate lines."""

    max_edits: int
    min_chars: int
    edit_percent: int

    def edits(self, length: np.ndarray) -> np.ndarray:
        """Return the edit limit between a line of this length and one of equal or shorter length."""
        return np.maximum(self.max_edits, length * self.edit_percent // 100)

    def bands(self, max_length: int) -> np.ndarray:
        """Return the length band boundaries, each about an eighth larger than the previous one."""
        bounds = [self.min_chars]
        while bounds[-1] <= max_length:
            bounds.append(bounds[-1] + bounds[-1] // 8 + 1)
        return np.array(bounds)

    def reach(self, length: np.ndarray) -> np.ndarray:
        """Return the edit limit between a line of this length and the longest line it can match."""
        return np.maximum(
            self.max_edits, length * self.edit_percent // (100 - self.edit_percent)
        )

    def widths(self, bands: np.ndarray) -> np.ndarray:
        """Return the largest segment width per band that gives every line at least `reach` + 1 segments."""
        lengths = np.arange(bands[0], bands[-1])
        return reduce_segments(
            lengths // (self.reach(lengths) + 1), bands - bands[0], np.minimum
        )

    def probes(self, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return runs of probes as (line, first start, last start, width, label, first segment, indexed segment count).

        At least one unchanged segment has no more edits than segments on each side of it. Adjacent segments share a
        label, in larger groups the further they can shift, which keeps the probe count linear in the line length.
        """
        bands = self.bands(lengths.max(initial=0))
        min_lengths = np.maximum(lengths - self.edits(lengths), self.min_chars)
        min_band, line_band = (
            np.searchsorted(bands, length, side="right") - 1
            for length in (min_lengths, lengths)
        )
        line, band = segment_ids(
            sizes_to_offsets(line_band - min_band + 1)
        ), concat_ranges(min_band, line_band - min_band + 1)

        band_limits = self.reach(bands[1:] - 1)
        group_sizes = band_limits // 8 + 1
        n_labels = (band_limits // group_sizes + 1)[band]
        line, band, label = (
            np.repeat(line, n_labels),
            np.repeat(band, n_labels),
            concat_ranges(np.zeros_like(n_labels), n_labels),
        )

        length = lengths[line]
        limit = band_limits[band]
        width = self.widths(bands)[band]
        first_seg = label * group_sizes[band]
        last_seg = np.minimum((label + 1) * group_sizes[band] - 1, limit)
        min_length_diff = np.maximum(length - bands[band + 1] + 1, 0)
        max_length_diff = length - bands[band]
        # Shifting by n positions costs n edits, and the remaining length difference costs one edit per character.
        left_shift = np.minimum(
            np.minimum(first_seg, limit - first_seg - min_length_diff),
            (limit - min_length_diff) // 2,
        )
        right_shift = np.minimum(
            np.minimum(last_seg, max_length_diff + limit - last_seg),
            (limit + max_length_diff) // 2,
        )
        start = first_seg * width - left_shift
        end = np.minimum(last_seg * width + right_shift, length - width)
        n_segments = np.maximum(
            np.minimum(last_seg, self.reach(length)) - first_seg + 1, 0
        ) * (band == line_band[line])
        return tuple(
            values[start <= end]
            for values in (
                line,
                start,
                end,
                width,
                band << 32 | label,
                first_seg,
                n_segments,
            )
        )

    def keys(
        self,
        lines: pa.Array,
        find_shared: SharedKeyFilter | None = None,
        lookup_tags: TagLookup | None = None,
        dtype=bool,
    ) -> tuple[np.ndarray, ...]:
        """Return arrays of (line, key, whether the line is indexed under the key). Short lines have no keys.

        Without `find_shared`, these are partial keys. With it, they are the full keys of substrings whose partial key
        is shared. A numeric `dtype` returns tags for the indexed partial keys, encoding each one's offset within its
        segment. `lookup_tags` restricts the result to substrings that match a tag.
        """
        char_bytes, offsets = _char_low_bytes(lines)
        line, start, end, width, *rest = self.probes(np.diff(offsets))
        order = np.argsort(width < _ANCHORED_WIDTH, kind="stable")
        line, start, end, width, label, first_seg, n_segments = (
            values[order] for values in (line, start, end, width, *rest)
        )
        line_offset, anchored, (anchors, anchor_bounds) = (
            offsets[line],
            width >= _ANCHORED_WIDTH,
            _select_anchors(char_bytes),
        )

        # Anchored runs sort first and are addressed by anchor index. The rest are addressed by character position.
        def to_probe_index(run: np.ndarray | slice, start: np.ndarray) -> np.ndarray:
            positions = line_offset[run] + start
            n_anchored = np.count_nonzero(anchored[run])
            positions[:n_anchored] = (
                np.searchsorted(anchor_bounds, positions[:n_anchored], side="right") - 1
            )
            return positions

        first_probe = to_probe_index(slice(None), start)
        sizes, run = to_probe_index(slice(None), end) - first_probe + 1, segment_ids(
            sizes_to_offsets(n_segments)
        )
        run_bounds = sizes_to_offsets(sizes)
        hasher = _SubstringHashes(char_bytes)
        seg_starts = concat_ranges(first_seg, n_segments) * width[run]
        positions = concat_ranges(first_probe, sizes)
        n_anchored = run_bounds[np.count_nonzero(anchored)]
        positions[:n_anchored] = anchors.take(positions[:n_anchored])
        indexed = np.zeros(len(positions), dtype)
        seg_probes = (run_bounds[:-1] - first_probe)[run] + to_probe_index(
            run, seg_starts
        )
        indexed[seg_probes] = (
            INDEXED << positions[seg_probes] - line_offset[run] - seg_starts
        )

        partial_width = width - anchored * (_ANCHOR_PLACES - 1)
        seed = label.view(np.uint64) * HASH_MULTIPLIER
        keys = hasher.of(
            positions, np.repeat(partial_width, sizes), np.repeat(seed, sizes)
        )
        if find_shared is None:
            return np.repeat(line, sizes), keys, indexed

        shared = find_shared(keys)
        tags = (
            np.full(len(shared), TAG_BITS, np.uint8)
            if lookup_tags is None
            else lookup_tags(keys[shared])
        )
        tagged = np.flatnonzero(tags > 0)
        bits = np.flatnonzero(
            np.unpackbits(tags[tagged] // INDEXED, bitorder="little").view(bool)
        )
        shared = shared[tagged[bits >> 3]]
        anchor_offset = bits & 7
        run = segment_ids(run_bounds).take(shared)
        starts = positions[shared] - line_offset[run] - anchor_offset
        valid = np.flatnonzero(
            (start[run] <= starts)
            & (starts <= end[run])
            & (anchored[run] | (anchor_offset == 0))
        )
        run, start = run[valid], starts[valid]
        keys = hasher.of(line_offset[run] + start, width[run], seed[run])
        indexed = (indexed[shared[valid]] > 0) & (start % width[run] == 0)
        # Deduplicate keys within each line, so the key count per chunk stays bounded for repetitive lines.
        encoded_keys = pa.array(keys + line[run].view(np.uint64)).dictionary_encode()
        codes = to_numpy(encoded_keys.indices)
        unique_indices = np.zeros(len(encoded_keys.dictionary), np.int64)
        unique_indices[codes] = np.arange(len(codes))
        unique_indices[codes[indexed]] = np.flatnonzero(indexed)
        return line[run[unique_indices]], keys[unique_indices], indexed[unique_indices]

    def marked_parts(self, chunk: pa.RecordBatch) -> Iterator[tuple]:
        lines = split_lines(chunk["text"]).distinct
        return (
            self.keys(lines[span], dtype=np.uint8)[1:]
            for span in iter_text_slices(lines, _SLICE_BYTES)
        )

    def ranked_keys(
        self,
        chunk: pa.RecordBatch,
        find_shared: SharedKeyFilter,
        lookup_tags: TagLookup,
    ) -> tuple[np.ndarray, ...]:
        """Return whole-line keys for matching exact duplicates, followed by the `keys` for matching near duplicates."""
        lines = split_lines(chunk["text"])
        ranks = _line_ranks(lines.distinct)
        is_duplicated = np.bincount(lines.codes, minlength=len(lines.distinct)) > 1
        signatures = _line_signatures(lines.distinct)
        near_entries, exact_entries = (
            np.column_stack([values, signatures])
            for values in (ranks, _per_chunk_ranks(chunk, ranks))
        )
        postings = [
            (
                ranks,
                np.where(is_duplicated, INDEXED | SEVERAL, INDEXED).astype(np.uint8),
                exact_entries,
            )
        ]
        for span in iter_text_slices(lines.distinct, _SLICE_BYTES):
            line, keys, indexed = self.keys(
                lines.distinct[span], find_shared, lookup_tags
            )
            postings.append(
                (keys, indexed * np.uint8(INDEXED), near_entries[span].take(line, 0))
            )
        return tuple(map(np.concatenate, zip(*postings, strict=True)))

    def outlines_allow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the signature pairs whose lines could be within the edit limit.

        An edit changes at most two character counts, or one count and the length, by one each.
        """
        left_length, right_length = (
            signatures.view(np.uint16)[:, 0].astype(np.int64)
            for signatures in (left, right)
        )
        length_diff, limits = np.abs(left_length - right_length), self.edits(
            max_length := np.maximum(left_length, right_length)
        )
        distance = np.zeros(len(left), np.uint16)
        for count_diff in (
            np.abs(left.view(np.int8) - right.view(np.int8)).view(np.uint8).T[2:]
        ):
            distance += count_diff
        return (length_diff <= limits) & (length_diff + distance <= 2 * limits) | (
            max_length == _OUTLINE_LENGTH
        )


def _char_low_bytes(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the low byte of each character as a ragged array.

    The low byte distinguishes most characters, and truncating to it never increases a distance.
    """
    points, offsets = to_code_points(lines)
    return points.astype(np.uint8), offsets


def _words(char_bytes: np.ndarray) -> np.ndarray:
    """Return the 64-bit word starting at each byte position."""
    padded = np.append(char_bytes, np.zeros(_WORD_CHARS, np.uint8))
    return sliding_window_view(padded, _WORD_CHARS).view("<u8")[:-1, 0].copy()


def _line_signatures(lines: pa.Array) -> np.ndarray:
    signatures = np.zeros((len(lines), 2 + _OUTLINE_TALLIES), np.uint8)
    for span in iter_text_slices(lines, _SLICE_BYTES):
        char_bytes, offsets = _char_low_bytes(lines[span])
        signatures.view(np.uint16)[span, 0] = np.minimum(
            np.diff(offsets), _OUTLINE_LENGTH
        )
        bin_ids = (
            char_bytes * int(HASH_MULTIPLIER >> 56) // (255 // _OUTLINE_TALLIES + 1)
        )
        for bin_id in range(_OUTLINE_TALLIES):
            signatures[span, 2 + bin_id] = reduce_segments(
                (bin_ids == bin_id).view(np.uint8), offsets, dtype=np.uint8
            )
    return signatures.view(np.uint64)


def _suspects(chunk: pa.RecordBatch, holdings: SharedKeyRanks) -> pa.Table:
    """Return the duplicate candidates: non-blank lines that share a key.

    If a line shares a key with a non-identical line, its first occurrence in the chunk gets a `profile`, whose `keys`
    identify its buckets.
    """
    lines = split_lines(chunk["text"])
    ranks = _line_ranks(lines.distinct)
    starts, stops = (
        np.searchsorted(holdings.ranks, ranks, side) for side in ("left", "right")
    )
    has_shared_key = (sizes := stops - starts) > 0
    has_shared_key[find_hashes(holdings.ranks, _per_chunk_ranks(chunk, ranks))[0]] = (
        True
    )
    positions = np.flatnonzero(
        (has_shared_key & to_numpy(has_word(lines.distinct)))[lines.codes]
    )
    codes, first_indices, inverse = np.unique(
        lines.codes[positions], return_index=True, return_inverse=True
    )
    digests = map(
        xxhash.xxh3_128_digest, to_numpy(lines.distinct.take(codes).cast(pa.binary()))
    )

    codes, first_indices = codes[sizes[codes] > 0], first_indices[sizes[codes] > 0]
    texts = lines.distinct.take(codes).cast(pa.string())
    posting_indices = concat_ranges(starts[codes], sizes[codes])
    postings = [
        holdings.highest[posting_indices].astype(np.int64),
        holdings.indexed[posting_indices],
    ]
    key_lists = to_list_array(
        pa.StructArray.from_arrays(postings, ["key", "indexed"]),
        sizes_to_offsets(sizes[codes]),
    )
    profiles = pa.StructArray.from_arrays(
        [texts, *_compute_sketches(texts), key_lists],
        ["line", *_SKETCH_COLUMNS, "keys"],
    )
    row_indices = segment_ids(lines.bounds)[positions]
    return pa.table(
        {
            "row_id": chunk["row_id"].take(row_indices),
            "doc_id": chunk["doc_id"].take(row_indices),
            "line_no": positions - lines.bounds[row_indices],
            "digest": pa.array(digests, pa.binary()).take(inverse),
            "profile": scattered(profiles, first_indices, len(positions)),
        }
    )


def _line_ranks(lines: pa.Array) -> np.ndarray:
    """Return a hash-based rank per line, wide enough to distinguish lines that share a key."""
    return hash_strings(lines)


def _per_chunk_ranks(chunk: pa.RecordBatch, ranks: np.ndarray) -> np.ndarray:
    """Salt ranks by chunk so that the same line is counted separately in each chunk."""
    return ranks + np.uint64(chunk["row_id"][0].as_py() + 1)


def _lengths(lines: pa.Array) -> np.ndarray:
    return to_numpy(pc.utf8_length(lines)).astype(np.int64)


def _select_anchors(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor positions in ascending order and the bounds of the substring starts that select each one.

    The anchor offset is the position of the smallest of the first 15 trigram hashes, modulo `_ANCHOR_PLACES` (Groot
    Koerkamp and Pibiri, 2024). Since `_ANCHOR_PLACES` divides 15, a later substring never selects an earlier anchor.
    """
    padded = np.append(
        points.astype(np.uint16), np.zeros(_ANCHORED_WIDTH - 1, np.uint16)
    )
    multiplier = int(HASH_MULTIPLIER >> 48)
    trigram_hashes = (
        (padded[:-2] * multiplier + padded[1:-1]) * multiplier + padded[2:]
    ) * multiplier
    # The low four bits store the position within the window, which grows to 2, 4, 8 and 15 trigrams.
    minimizers = trigram_hashes & 0xFFF0
    for step in (1, 2, 4, 7):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:] + step)
    minimizers = minimizers.astype(np.uint8) & 15
    anchor_offsets = minimizers - minimizers // _ANCHOR_PLACES * _ANCHOR_PLACES
    is_new_anchor = np.ones(len(points) + 1, bool)
    is_new_anchor[1:-1] = anchor_offsets[1:] + 1 != anchor_offsets[:-1]
    anchor_bounds = np.flatnonzero(is_new_anchor)
    return anchor_bounds[:-1] + anchor_offsets.take(anchor_bounds[:-1]), anchor_bounds


class _SubstringHashes:
    """Hash substrings by reading their `_char_low_bytes` one machine word at a time."""

    def __init__(self, char_bytes: np.ndarray):
        self._words = _words(char_bytes)

    def of(self, start: np.ndarray, width: np.ndarray, seed: np.ndarray) -> np.ndarray:
        prefixes = self._words.take(start)
        suffixes = self._words.take(start + width - _WORD_CHARS, mode="clip")
        narrow = np.flatnonzero(width < _WORD_CHARS)
        wide = np.flatnonzero(width > 2 * _WORD_CHARS)
        prefixes[narrow] &= (1 << 8 * width[narrow].astype(np.uint64)) - 1
        suffixes[narrow] = 0
        sizes = (width[wide] - 1) // _WORD_CHARS - 1
        offsets = concat_ranges(np.ones_like(sizes), sizes) * _WORD_CHARS
        middle_hashes = _mix_hashes(
            self._words.take(np.repeat(start[wide], sizes) + offsets),
            offsets.view(np.uint64) * HASH_MULTIPLIER,
        )
        suffixes[wide] += reduce_segments(
            middle_hashes, sizes_to_offsets(sizes), dtype=np.uint64
        )
        return _mix_hashes(_mix_hashes(prefixes, seed), suffixes)


def _mix_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Mix `values` into `hashes` in place."""
    hashes += values
    hashes *= HASH_MULTIPLIER
    hashes ^= hashes >> 32
    return hashes


def _histogram_distance_sql(left: str, right: str) -> str:
    """Build SQL for the L1 distance between two packed histograms (counts modulo 128). Modulo 511 sums the fields."""
    low_bits = sum(1 << shift for shift in _TALLY_SHIFTS)
    differences = f"(({left} | {low_bits << 7}L) - {right})"
    sign_bits = f"(shiftright({differences}, 6) & {low_bits}L)"
    return f"((({differences} & {low_bits * 127}L) ^ ({sign_bits} * 127)) + {sign_bits}) % 511"


def _bigram_hashes(
    points: np.ndarray, offsets: np.ndarray, hash_bits: int
) -> np.ndarray:
    """Hash each character together with the next character or an end-of-line marker."""
    next_points = np.roll(points, -1)
    next_points[offsets[1:] - 1] = 0
    return (
        (points * HASH_MULTIPLIER + next_points) * HASH_MULTIPLIER >> 64 - hash_bits
    ).view(np.int64)


def _bigram_histograms(lines: pa.Array) -> np.ndarray:
    """Return a 256-bin bigram histogram per line, with counts modulo 256."""
    histograms = np.zeros((len(lines), 256), np.int8)
    for span in iter_text_slices(lines, _SLICE_BYTES):
        points, offsets = to_code_points(lines[span])
        bin_ids = segment_ids(offsets) << 8 | _bigram_hashes(points, offsets, 8)
        histograms[span] = np.bincount(
            bin_ids, minlength=histograms[span].size
        ).reshape(-1, 256)
    return histograms


def _bigram_histogram_distance(histograms: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Return the L1 distance between the `_bigram_histograms` of each pair. One edit adds at most four."""
    batches = np.array_split(pairs, pairs.shape[1] * 256 // _SLICE_BYTES + 1, axis=1)
    return np.concatenate(
        [
            np.abs(histograms[a] - histograms[b]).view(np.uint8).sum(1, np.uint16)
            for a, b in batches
        ]
    )


def _compute_sketches(lines: pa.Array) -> np.ndarray:
    """Return each line's sketch: the packed character histogram words and one word of bigram parity bits."""
    sketches = np.zeros((len(_SKETCH_COLUMNS), len(lines)), np.int64)
    n_bins = len(_TALLY_WORDS) * len(_TALLY_SHIFTS)
    for span in iter_text_slices(lines, _SLICE_BYTES):
        points, offsets = to_code_points(lines[span])
        counts = np.bincount(
            segment_ids(offsets) * n_bins + points % n_bins,
            minlength=(len(offsets) - 1) * n_bins,
        )
        fields = (
            counts.reshape(-1, len(_TALLY_WORDS), len(_TALLY_SHIFTS)) & 127
        ) << _TALLY_SHIFTS
        sketches[:-1, span] = fields.sum(axis=2).T
        sketches[-1, span] = reduce_segments(
            1 << _bigram_hashes(points, offsets, 6), offsets, np.bitwise_xor
        )
    return sketches
