"""Exact Jaccard self-join on word shingles, using a grouped prefix join (Bouros, Ge and Mamoulis, 2012).

1. Count shingles across the corpus and sort each document's shingles by ascending frequency. Two similar documents
   must share a shingle among the first few, their *prefix*. Shingles unique to one document can be dropped, and a
   document whose prefix contains only unique shingles is pruned. This eliminates most documents.
2. Deduplicate identical sets. Sets with the same size and prefix form a *group*, indexed once under that prefix.
3. Apply length, positional and bitmap filters to pairs of groups that share a shingle.
4. Expand the remaining group pairs into member pairs and verify them by computing the exact intersection.

A document's set contains its distinct `width`-word shingles, after ASCII lowercasing and splitting on ASCII
whitespace. A shorter text yields one shingle. A text that is null or has no words matches nothing. Texts are never
truncated, and the threshold is inclusive. Rows with null or duplicate IDs are treated like any other document.
Shingles are identified by 64-bit hashes. Empty input produces empty output.
"""

from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    bit_and,
    bit_or,
    coalesce,
    col,
    count,
    expr,
    first,
    octet_length,
    struct,
)

from rowtally.llm import buckets
from rowtally.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    reduce_segments,
    scattered,
    segment_value_counts,
    window_hashes,
)
from rowtally.llm.corpus import join_lookup, assign_row_ids, document_sort_key, settle
from rowtally.llm.counts import KeyCounts, map_with_counts
from rowtally.llm.text import iter_text_slices, split_words, to_valid_utf8
from rowtally.operators.components import connected_components
from rowtally.operators.lookup import lookup_join
from rowtally.sources.scratch import Staged

# Number of 64-bit words in a set's bitmap. Each shared shingle toggles one bit (Sandes et al., 2020).
_BITMAP_WORDS = 4
_LONGS = pa.list_(pa.int64())
_PROFILE = pa.struct(
    {
        "group": pa.binary(),
        "typicality": pa.float64(),
        "shared": _LONGS,
        "bitmap": _LONGS,
    }
)
_PROFILE_DDL = "struct<group: binary, typicality: double, shared: array<long>, bitmap: array<long>>"


class JaccardJoin:
    """Links documents (`doc_id`, `text`) whose shingle sets meet a Jaccard similarity threshold."""

    def __init__(self, docs: DataFrame, width: int = 5, threshold: float = 0.8):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "Shingles need at least one word, and the threshold must lie above 0 and at most at 1"
            )
        self._threshold = ratio = Fraction(threshold).limit_denominator(1_000_000)
        self._corpus = assign_row_ids(docs, octet_length("text"))
        self._described = map_with_counts(
            self._corpus.df.select(
                "row_id",
                col("row.doc_id").cast("long").alias("doc_id"),
                to_valid_utf8("row.text"),
            ),
            self._corpus.size,
            lambda batch: _ShingleSets.of(batch["text"], width).key_counts(),
            lambda batch, global_counts: _describe(
                batch, _ShingleSets.of(batch["text"], width), global_counts, ratio
            ),
            f"row_id long, doc_id long, size long, digest binary, profile {_PROFILE_DDL}",
            least=2,
            # Overcounting only affects shingle order, and the join result does not depend on that order.
            key_bytes=6,
        )
        # Deduplicated candidate sets. Each set's `node` is its minimum row ID.
        self._sets = settle(
            self._described.df.where("profile IS NOT NULL")
            .groupBy("digest", "size")
            .agg(F.min("row_id").alias("node"), first("profile").alias("profile"))
            .select("node", "size", "profile.*")
        )

    def components(self) -> DataFrame:
        """Return (`doc_id`, `n_shingles`, `component_id`, `component_size`, `n_copies`, `is_first`) for every row.

        `component_id` is the smallest ID in the connected component, and is null only if all its IDs are null.
        `is_first` marks one row per component. `n_copies` counts rows with an identical set, including this one.
        """
        return self._classified().drop("row_id")

    def representatives(self) -> DataFrame:
        """Return the first row of each component, with all its columns."""
        duplicates = settle(self._classified().where("NOT is_first").select("row_id"))
        return self._corpus.join(duplicates, "left_anti").select("row.*")

    def links(self) -> DataFrame:
        """Return (`doc_id`, `other_id`, `jaccard`) for every matching pair of distinct sets.

        Each set is identified by its smallest ID. A large cluster of near-duplicates produces a quadratic number
        of links. `components` does not need to compute them all.
        """
        groups = self._groups()
        postings = buckets.with_hubs(self._postings(groups))
        singleton_postings = postings.narrowed(
            postings.df.withColumn("component", col("entry.node"))
        )
        self_pairs = groups.df.where("members > 1").selectExpr("node AS a", "node AS b")
        pairs = settle(
            buckets.cross_component_pairs(
                singleton_postings, self._may_link() & _is_first_shared_shingle()
            ).union(self_pairs)
        )
        links = settle(
            self._verified(_expand_leader_pairs(pairs, settle(self._members(groups))))
        )
        distinct_sets = self._copies()
        for side in "ab":
            doc_ids = distinct_sets.narrowed(
                distinct_sets.df.selectExpr(
                    f"node AS {side}", f"first.doc_id AS {side}_id"
                )
            )
            links = settle(join_lookup(links, doc_ids, side))
        sorted_ids = array_sort(array("a_id", "b_id"))
        return links.df.select(
            sorted_ids[0].alias("doc_id"), sorted_ids[1].alias("other_id"), "jaccard"
        )

    def _classified(self) -> DataFrame:
        distinct_sets = self._copies()
        components = self._linked_sets()
        labeled_sets = lookup_join(
            distinct_sets.df, components, "node", "left", balanced=True
        ).where("component IS NOT NULL OR count > 1")
        labeled_sets = settle(
            labeled_sets.withColumn("component", coalesce("component", "node"))
        )
        component_stats = labeled_sets.df.groupBy("component").agg(
            F.min("first").alias("head"), F.sum("count").alias("rows")
        )
        digest_stats = settle(
            join_lookup(labeled_sets, settle(component_stats), "component").select(
                "digest", "count", "head", "rows"
            )
        )
        return lookup_join(
            self._described.df.drop("profile"),
            digest_stats,
            "digest",
            "left",
            key_counts=digest_stats.df,
        ).selectExpr(
            "row_id",
            "doc_id",
            "size AS n_shingles",
            "coalesce(head.doc_id, doc_id) AS component_id",
            "coalesce(rows, 1) AS component_size",
            "coalesce(count, 1) AS n_copies",
            "coalesce(head.row_id, row_id) = row_id AS is_first",
        )

    def _copies(self) -> Staged:
        """Return (`digest`, `node`, `first`, `count`) for every distinct set."""
        aggregations = [
            F.min("row_id").alias("node"),
            F.min(document_sort_key()).alias("first"),
            count("*").alias("count"),
        ]
        return settle(self._described.df.groupBy("digest").agg(*aggregations))

    def _linked_sets(self) -> Staged:
        """Return (`node`, `component`) for sets with at least one link."""
        groups = self._groups()
        postings = buckets.with_hubs(self._postings(groups))
        members = settle(self._members(groups))
        # First compare each member with its own group leader and the leaders of its group's hubs.
        hub_pairs = buckets.hub_pairs(postings, self._may_link()).union(
            groups.df.select("node", "node")
        )
        seed_pairs = join_lookup(
            members, settle(hub_pairs.toDF("leader", "b")), "leader"
        )
        seed_pairs = settle(seed_pairs.where("node != b").selectExpr("node AS a", "b"))
        links = settle(self._verified(seed_pairs).drop("jaccard"))
        components = connected_components(links.df, links.rows)

        # Members of a group that are already in the same component form a cell, which is filtered as a unit.
        members = settle(buckets.with_components(members, components))
        bitmaps = [
            array(
                *[agg_func(col("bitmap")[word]) for word in range(_BITMAP_WORDS)]
            ).alias(name)
            for name, agg_func in (("in_all", bit_and), ("in_any", bit_or))
        ]
        cell_summary = struct(F.max("n_shared").alias("n_shared"), *bitmaps).alias(
            "outline"
        )
        cells = settle(
            members.df.groupBy("leader", "component").agg(
                F.min("node").alias("cell"), cell_summary
            )
        )
        leader_postings = postings.narrowed(
            postings.df.drop("hub").withColumn("leader", col("entry.node"))
        )
        cell_entry = (
            col("entry")
            .withField("node", col("cell"))
            .withField("outline", col("outline"))
            .alias("entry")
        )
        cell_postings = settle(
            join_lookup(cells, leader_postings, "leader").select(
                "key", "indexed", "is_hub", cell_entry, "component"
            )
        )
        pairs = settle(
            buckets.cross_component_pairs(
                cell_postings,
                self._may_link() & _is_first_shared_shingle() & self._bitmaps_allow(),
            )
        )
        if not pairs.rows:
            return components

        join_key = struct("leader", "component").alias("part")
        cell_members = join_lookup(
            members.narrowed(members.df.select("node", join_key)),
            cells.narrowed(cells.df.select(join_key, col("cell").alias("leader"))),
            "part",
        )
        candidates = _expand_leader_pairs(pairs, settle(cell_members.drop("part")))
        return buckets.merge_components(
            components, settle(self._verified(candidates).drop("jaccard"))
        )

    def _groups(self) -> Staged:
        """Return one row per group, where `node` is the member with the highest `typicality`."""
        numerator, denominator = self._threshold.as_integer_ratio()
        sets = self._sets.df.selectExpr(
            "group",
            "size",
            "struct(typicality, node) AS member",
            "array_size(shared) AS n_shared",
            f"slice(shared, 1, int(array_size(shared) - (size * {numerator} + {denominator - 1}) div {denominator} + 1)) AS prefix",
        )
        aggregations = [
            F.max("member").alias("leader"),
            first("prefix").alias("prefix"),
            count("*").alias("members"),
        ]
        return settle(
            sets.groupBy("group", "size", "n_shared")
            .agg(*aggregations)
            .select("*", "leader.*")
            .drop("leader")
        )

    def _members(self, groups: Staged) -> DataFrame:
        """Return (`node`, `n_shared`, `bitmap`, `leader`) for every set."""
        leaders = groups.narrowed(groups.df.selectExpr("group", "node AS leader"))
        sets = self._sets.df.selectExpr(
            "group", "node", "array_size(shared) AS n_shared", "bitmap"
        )
        return join_lookup(self._sets.narrowed(sets), leaders, "group").drop("group")

    def _postings(self, groups: Staged) -> DataFrame:
        """Build an inverted index posting for each shingle in each group's prefix.

        `rest` counts the shingles from that position onward. The smaller set of a matching pair is indexed.
        """
        numerator, denominator = self._threshold.as_integer_ratio()
        previous_expr = (
            "concat(array(NULL), slice(prefix, 1, array_size(prefix) - 1)) AS previous"
        )
        exploded = groups.df.selectExpr("*", previous_expr).selectExpr(
            "*", "posexplode(arrays_zip(prefix, previous))"
        )
        return exploded.selectExpr(
            "col.prefix AS key",
            f"(n_shared - pos) * {numerator + denominator}L >= {2 * numerator} * size AS indexed",
            "struct(typicality, node, size, n_shared - pos AS rest, col.previous AS previous) AS entry",
            "members",
        )

    def _may_link(self) -> Column:
        return self._reaches("least(a.rest, b.rest)", "a.size + b.size")

    def _bitmaps_allow(self) -> Column:
        """Build the bitmap filter predicate for a pair of cells.

        A bit set in every member of one cell and no member of the other implies a shingle found on only one side.
        """
        differing_bits = " + ".join(
            f"bit_count({side}.outline.in_all[{word}] & ~{other_side}.outline.in_any[{word}])"
            for side, other_side in ("ab", "ba")
            for word in range(_BITMAP_WORDS)
        )
        return self._reaches(
            f"(a.outline.n_shared + b.outline.n_shared - ({differing_bits})) div 2",
            "a.size + b.size",
        )

    def _reaches(self, overlap_expr: str, total_size_expr: str) -> Column:
        numerator, denominator = self._threshold.as_integer_ratio()
        return expr(
            f"({overlap_expr}) * {numerator + denominator}L >= {numerator} * ({total_size_expr})"
        )

    def _verified(self, pairs: Staged) -> DataFrame:
        """Return the node pairs (`a`, `b`) that meet the threshold, with their `jaccard` similarity."""
        for side in "ab":
            sets = self._sets.df.selectExpr(
                f"node AS {side}", f"size AS {side}_size", f"shared AS {side}_shared"
            )
            pairs = pairs.narrowed(join_lookup(pairs, self._sets.narrowed(sets), side))
        overlap_expr = "array_size(array_intersect(a_shared, b_shared))"
        matches = pairs.df.where(
            self._reaches(overlap_expr, "a_size + b_size")
        ).withColumn("overlap", expr(overlap_expr))
        return matches.selectExpr(
            "a", "b", "overlap / (a_size + b_size - overlap) AS jaccard"
        )


def _is_first_shared_shingle() -> Column:
    """Exclude pairs that also share their previous shingle, since they were already paired on that key."""
    return expr("coalesce(a.previous != b.previous, true)")


def _expand_leader_pairs(pairs: Staged, members: Staged) -> Staged:
    """Expand leader pairs into unique member pairs, using the (`node`, `leader`) mapping in `members`."""
    left_expanded = settle(
        buckets.grid_join(
            pairs.df, members.df.selectExpr("leader AS a", "node AS a_node"), "a"
        )
    )
    member_pairs = buckets.grid_join(
        left_expanded.df, members.df.selectExpr("leader AS b", "node AS b_node"), "b"
    )
    return settle(
        member_pairs.where("a != b OR a_node < b_node").selectExpr(
            "a_node AS a", "b_node AS b"
        )
    )


class _ShingleSets(NamedTuple):
    """Sorted shingle hashes for a batch of texts, stored as a ragged array with one digest per set."""

    keys: np.ndarray
    bounds: np.ndarray
    digests: list[bytes]

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "_ShingleSets":
        keys, sizes = zip(
            *[
                _distinct_shingles(texts[span], width)
                for span in iter_text_slices(texts)
            ],
            strict=True,
        )
        keys, offsets = np.concatenate(keys), sizes_to_offsets(np.concatenate(sizes))
        digests = [
            xxhash.xxh3_128_digest(keys[start:stop])
            for start, stop in pairwise(offsets.tolist())
        ]
        return cls(keys, offsets, digests)

    def is_first_copy(self) -> np.ndarray:
        first_index: dict[bytes, int] = {}
        return np.array(
            [
                first_index.setdefault(digest, i) == i
                for i, digest in enumerate(self.digests)
            ]
        )

    def key_counts(self) -> KeyCounts:
        """Count the distinct sets that contain each shingle."""
        keys = self.keys[np.repeat(self.is_first_copy(), np.diff(self.bounds))]
        return KeyCounts(*np.unique(keys, return_counts=True))


def _distinct_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(pc.ascii_lower(texts))
    # Zero-pad each text so that one with fewer than `width` words still fills a window.
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], width - 1), 0)
    window_counts = np.maximum(words.counts - width + 1, words.counts > 0)
    starts = concat_ranges(
        sizes_to_offsets(words.counts + width - 1)[:-1], window_counts
    )
    keys, _, offsets = segment_value_counts(
        window_hashes(padded, width)[starts], sizes_to_offsets(window_counts)
    )
    return keys, np.diff(offsets)


def _describe(
    batch: pa.RecordBatch,
    sets: _ShingleSets,
    global_counts: KeyCounts,
    threshold: Fraction,
) -> pa.Table:
    """Return each row's set size and digest.

    `profile` is populated only for the first occurrence of a set with enough shared shingles to meet the threshold.
    """
    sizes = np.diff(sets.bounds)
    frequencies = global_counts.of(sets.keys)
    shared_counts = reduce_segments(frequencies > 0, sets.bounds)
    prefix_sizes = (
        shared_counts + (-sizes * threshold.numerator) // threshold.denominator + 1
    )
    candidate_indices = np.flatnonzero(
        (prefix_sizes > 0) & (sizes > 0) & sets.is_first_copy()
    )

    profiles = []
    for i in candidate_indices:
        segment = slice(sets.bounds[i], sets.bounds[i + 1])
        order = np.argsort(frequencies[segment], kind="stable")[-shared_counts[i] :]
        keys = sets.keys[segment][order].view(np.int64)
        group_key = xxhash.xxh3_128_digest(keys[: prefix_sizes[i]], seed=int(sizes[i]))
        bit_flips = np.bincount(
            keys % (64 * _BITMAP_WORDS), minlength=64 * _BITMAP_WORDS
        )
        typicality = np.log(frequencies[segment][order]).sum() / sizes[i]
        profiles.append(
            (group_key, typicality, keys, np.packbits(bit_flips % 2).view(np.int64))
        )

    # Empty sets are not duplicates of each other, so each uses its row ID as a unique digest.
    row_ids = batch["row_id"].to_pylist()
    digests = [
        digest if size else row_id.to_bytes(8)
        for digest, size, row_id in zip(sets.digests, sizes, row_ids)
    ]
    return pa.table(
        {
            "row_id": batch["row_id"],
            "doc_id": batch["doc_id"],
            "size": sizes,
            "digest": pa.array(digests, pa.binary()),
            "profile": scattered(
                pa.array(profiles, _PROFILE), candidate_indices, len(batch)
            ),
        }
    )
